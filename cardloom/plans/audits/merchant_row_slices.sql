WITH numbered AS (SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, * FROM merchants)
SELECT 'head' AS slice, * FROM numbered WHERE position < 5
UNION ALL
SELECT 'tail', * FROM numbered WHERE position >= (SELECT count(*) - 5 FROM merchants)
UNION ALL
SELECT 'picked', * FROM numbered WHERE position IN (4182, 4183)
