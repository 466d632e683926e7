-- uses: parsed_lines
SELECT file_name, line_no,
       fields[1] AS merchant_id,
       fields[2]::BIGINT AS merchant_group_id,
       fields[3]::BIGINT AS merchant_category_id,
       fields[4]::BIGINT AS subsector_id,
       fields[5]::DOUBLE AS numerical_1,
       fields[6]::DOUBLE AS numerical_2,
       fields[7] AS category_1,
       fields[8] AS most_recent_sales_range,
       fields[9] AS most_recent_purchases_range,
       fields[10]::DOUBLE AS avg_sales_lag3,
       fields[11]::DOUBLE AS avg_purchases_lag3,
       fields[12]::INT AS active_months_lag3,
       fields[13]::DOUBLE AS avg_sales_lag6,
       fields[14]::DOUBLE AS avg_purchases_lag6,
       fields[15]::INT AS active_months_lag6,
       fields[16]::DOUBLE AS avg_sales_lag12,
       fields[17]::DOUBLE AS avg_purchases_lag12,
       fields[18]::INT AS active_months_lag12,
       fields[19] AS category_4,
       fields[20]::BIGINT AS city_id,
       fields[21]::BIGINT AS state_id,
       fields[22]::INT AS category_2
FROM parsed_lines
WHERE feed = 'merchants' AND verdict = 'accepted'
