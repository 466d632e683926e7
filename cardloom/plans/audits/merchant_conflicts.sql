WITH spelled AS (
    SELECT merchant_id,
           [nullif((COLUMNS('^(numerical_.*|avg_.*)$') + 0)::VARCHAR, 'nan')] AS '\0',
           [COLUMNS(lambda name: NOT regexp_matches(name, '^(numerical_|avg_|row_id|merchant_id)'))::VARCHAR] AS '\0'
    FROM merchants
), varied AS (
    SELECT merchant_id, name
    FROM (UNPIVOT spelled ON COLUMNS(* EXCLUDE (merchant_id)))
    GROUP BY merchant_id, name
    HAVING count(DISTINCT value) > 1
)
SELECT merchant_id, count(*) AS records, count(DISTINCT spelled) AS distinct_records,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM varied
        WHERE varied.merchant_id = spelled.merchant_id) AS conflicting_columns
FROM spelled
GROUP BY merchant_id
HAVING count(*) > 1
