WITH predicted AS (
    SELECT target, avg(target) OVER (PARTITION BY feature_1, feature_2, feature_3) AS prediction FROM train_cards
)
SELECT cohort, count(target) AS cards, sqrt(avg(pow(target - prediction, 2))) AS rmse,
       min(prediction) AS prediction_min, max(prediction) AS prediction_max
FROM (VALUES ('all'), ('outlier'), ('normal')) cohorts(cohort)
LEFT JOIN predicted ON cohort IN ('all', if(target < -25, 'outlier', 'normal'))
GROUP BY cohort
