-- uses: raw_feature_values
WITH explored AS (
    SELECT * FROM raw_feature_values WHERE feature NOT LIKE 'feature%' AND feature != 'purchase_amount_count'
)
SELECT a.feature AS col_a, b.feature AS col_b, count(a.value + b.value) AS cards,
       nullif(corr(a.value, b.value), 'NaN') AS corr
FROM explored a JOIN explored b USING (card_id)
GROUP BY ALL
