-- Each distinct line with its unquoted fields and its verdict. A layout has one letter per field:
-- s for text, i and l for 32-bit and 64-bit integers, d for a double, t for a time and m for a month.
WITH layouts(feed, kinds, required) AS (
    VALUES ('transactions', 'sstdiissisllll', [1, 3]), ('merchants', 'slllddsssddiddiddislli', [1]),
           ('train', 'smiiid', [1, 6]), ('test', 'smiii', [1])
), lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields
    FROM (SELECT file_name, line_no, feed, line_text, count(*) AS copies FROM csv_lines GROUP BY ALL)
    LEFT JOIN layouts USING (feed)
), unquoted AS (
    SELECT *, [if(text IN ('', 'NA', 'NaN'), NULL, text)
               FOR text IN [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) FOR raw IN raw_fields]] AS fields
    FROM lines
)
SELECT file_name, line_no, feed, copies, fields,
       CASE WHEN kinds IS NULL OR line_no = 1 OR coalesce(line_text, '') = '' THEN 'skipped'
            WHEN array_to_string(raw_fields, ',') != line_text OR len(fields) != len(kinds) THEN 'bad_shape'
            WHEN list_contains(list_transform(fields, lambda text, place: text IS NULL OR CASE kinds[place]
                WHEN 'i' THEN regexp_full_match(text, '-?\d+(\.0)?') AND try_cast(text AS INT) IS NOT NULL
                WHEN 'l' THEN regexp_full_match(text, '-?\d+(\.0)?') AND try_cast(text AS BIGINT) IS NOT NULL
                WHEN 'd' THEN regexp_full_match(text, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|-?inf')
                WHEN 't' THEN strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                              IS NOT DISTINCT FROM text AND text NOT LIKE '0000%'
                WHEN 'm' THEN regexp_full_match(text, '\d{4}-(0[1-9]|1[0-2])') AND text NOT LIKE '0000%'
                ELSE true END), false) THEN 'bad_value'
            WHEN list_count(list_select(fields, required)) < len(required) THEN 'missing_required'
            ELSE 'accepted' END AS verdict
FROM unquoted
