SELECT row_id, min(row_id) OVER (PARTITION BY merchant_id) AS first_row_id, * EXCLUDE (row_id)
FROM merchants
QUALIFY row_id > first_row_id
