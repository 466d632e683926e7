-- uses: parsed_lines
SELECT file_name, feed, sum(copies)::BIGINT AS received, count(*) AS distinct_lines,
       count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (verdict = 'bad_value') AS bad_value,
       count(*) FILTER (verdict = 'missing_required') AS missing_required,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM parsed_lines
GROUP BY file_name, feed
