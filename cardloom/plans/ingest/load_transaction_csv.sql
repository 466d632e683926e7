-- uses: parsed_lines
SELECT file_name, line_no,
       fields[1] AS card_id,
       fields[2] AS merchant_id,
       fields[3]::TIMESTAMP AS purchase_date,
       fields[4]::DOUBLE AS purchase_amount,
       fields[5]::INT AS installments,
       fields[6]::INT AS month_lag,
       fields[7] AS authorized_flag,
       fields[8] AS category_1,
       fields[9]::INT AS category_2,
       fields[10] AS category_3,
       fields[11]::BIGINT AS merchant_category_id,
       fields[12]::BIGINT AS subsector_id,
       fields[13]::BIGINT AS city_id,
       fields[14]::BIGINT AS state_id
FROM parsed_lines
WHERE feed = 'transactions' AND verdict = 'accepted'
