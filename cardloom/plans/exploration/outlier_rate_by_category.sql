-- uses: raw_card_features
SELECT feature, value, count(*) AS cards, count(*) FILTER (target < -30) AS outliers,
       outliers / cards AS outlier_rate, avg(target) AS target_mean
FROM (SELECT target, COLUMNS('^(month_lag_max|feature_.|.*_top)$')::VARCHAR AS '\0' FROM raw_card_features)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
GROUP BY feature, value
