-- uses: process_data
WITH cells AS (
    SELECT *, regexp_matches(feature, '^feature_|_top$|^first_active_month[^E]') AS categorical,
           value IS NULL OR (NOT categorical AND value IN ('inf', '-inf', 'nan')) AS missing,
           bool_or(dataset = 'train') OVER (PARTITION BY feature, value) AS seen
    FROM (SELECT COLUMNS(* EXCLUDE (card_id, target))::VARCHAR AS '\0' FROM process_data)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset))))
)
SELECT feature,
       count(*) FILTER (missing AND dataset = 'train') AS train_missing,
       count(*) FILTER (missing AND dataset = 'test') AS test_missing,
       train_missing = 0 AND test_missing > 0 AS gaps_only_in_test,
       if(categorical, count(*) FILTER (NOT missing AND NOT seen), NULL) AS test_unseen
FROM cells
GROUP BY feature, categorical
