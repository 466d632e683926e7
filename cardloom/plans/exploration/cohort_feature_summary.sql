-- uses: raw_feature_values
SELECT cohort, feature, count(value) AS cards, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS minimum, median(value) AS median, max(value) AS maximum
FROM raw_feature_values
GROUP BY cohort, feature
