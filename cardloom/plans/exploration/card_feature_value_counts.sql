-- uses: outlier_rate_by_category
SELECT feature, value, cards FROM outlier_rate_by_category WHERE feature != 'month_lag_max'
