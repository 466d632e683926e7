-- uses: wide_feature_values
SELECT a.feature AS col_a, b.feature AS col_b, count(a.value + b.value) AS cards,
       nullif(corr(a.value, b.value), 'NaN') AS corr
FROM wide_feature_values a JOIN wide_feature_values b USING (card_id)
WHERE a.feature <= b.feature
GROUP BY ALL
