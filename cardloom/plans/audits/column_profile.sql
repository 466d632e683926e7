-- uses: raw_cells
SELECT table_name, column_name,
       count(*) - count(content) AS missing_rows,
       count(*) FILTER (isinf(number)) AS infinite_rows,
       count(DISTINCT content) AS distinct_values,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value
FROM raw_cells
GROUP BY table_name, column_name
