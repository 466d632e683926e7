WITH valid AS (
    SELECT * FROM merchants WHERE NOT isnan(avg_sales_lag3)
), merged AS (
    SELECT merchant_id,
           max(COLUMNS('^(merchant_group_id|active_months_lag.*)$')) AS '\1',
           arg_min(COLUMNS('^(merchant_category_id|subsector_id)$'), row_id) AS '\1',
           nullif(avg(if(isnan(COLUMNS('^(numerical_.*|avg_.*)$')), NULL, COLUMNS('^(numerical_.*|avg_.*)$'))),
                  'NaN') AS '\1',
           list(COLUMNS('^(category_[14])$')) AS '\1_values',
           min(nullif(regexp_extract(COLUMNS('^(most_recent_.*)$'), '^[A-E]$'), '')) AS '\1'
    FROM valid
    GROUP BY merchant_id
)
SELECT merchant_id, merchant_group_id, merchant_category_id, subsector_id, numerical_1, numerical_2,
       CASE WHEN list_contains(category_1_values, 'Both') OR list_has_all(category_1_values, ['Y', 'N']) THEN 'Both'
            WHEN list_contains(category_1_values, 'Y') THEN 'Y' ELSE 'N' END AS category_1,
       most_recent_sales_range, most_recent_purchases_range,
       avg_sales_lag3, avg_purchases_lag3, active_months_lag3,
       avg_sales_lag6, avg_purchases_lag6, active_months_lag6,
       avg_sales_lag12, avg_purchases_lag12, active_months_lag12,
       CASE WHEN list_contains(category_4_values, 'Both') OR list_has_all(category_4_values, ['Y', 'N']) THEN 'Both'
            WHEN list_contains(category_4_values, 'Y') THEN 'Y' ELSE 'N' END AS category_4
FROM merged
