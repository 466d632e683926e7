-- uses: raw_cells
SELECT table_name, column_name, content AS value,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY number, content) AS position,
       count(*) AS row_count
FROM raw_cells
WHERE content IS NOT NULL
  AND (table_name = 'train_cards' AND column_name LIKE 'feature%'
       OR table_name LIKE '%transactions'
          AND regexp_matches(column_name, '^(authorized|category|merchant|subsector|city|state)_'))
GROUP BY table_name, column_name, content, number
