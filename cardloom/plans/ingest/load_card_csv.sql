-- uses: parsed_lines
SELECT file_name, line_no, feed AS dataset,
       fields[1] AS card_id,
       (fields[2] || '-01')::DATE AS first_active_month,
       fields[3]::INT AS feature_1,
       fields[4]::INT AS feature_2,
       fields[5]::INT AS feature_3,
       fields[6]::DOUBLE AS target
FROM parsed_lines
WHERE feed IN ('train', 'test') AND verdict = 'accepted'
