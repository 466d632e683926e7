-- uses: raw_feature_values
SELECT a.feature AS col_a, b.feature AS col_b,
       nullif(corr(a.value, b.value) FILTER (cohort = 'Normal'), 'NaN') AS normal_corr,
       nullif(corr(a.value, b.value) FILTER (cohort = 'Outlier'), 'NaN') AS outlier_corr,
       normal_corr - outlier_corr AS difference
FROM raw_feature_values a JOIN raw_feature_values b USING (card_id, cohort)
GROUP BY col_a, col_b
