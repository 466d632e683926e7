-- uses: raw_feature_values
WITH plotted AS (
    SELECT * FROM raw_feature_values WHERE value IS NOT NULL AND (feature = 'target' OR feature LIKE '%mean')
), spreads AS (
    SELECT feature, count(*) AS n, min(value) AS smallest, max(value) AS largest,
           2 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / cbrt(count(*)) AS width
    FROM plotted
    GROUP BY feature
), layouts AS (
    SELECT feature, n, if(smallest = largest, smallest - 0.5, smallest) AS low,
           if(smallest = largest, largest + 0.5, largest) AS high,
           least(50, CASE WHEN smallest = largest THEN 1 WHEN width = 0 THEN floor(sqrt(n))
                          ELSE ceil((largest - smallest) / width) END)::INT AS bins
    FROM spreads
), edges AS (
    SELECT feature, n, bin::INT AS bin, bin = bins - 1 AS is_last, (high - low) / bins AS step,
           low + bin * step AS lower_edge, if(is_last, high, low + (bin + 1) * step) AS upper_edge
    FROM (SELECT *, unnest(range(bins)) AS bin FROM layouts)
)
SELECT e.feature, bin, lower_edge, upper_edge, count(value) AS cards, count(value) / any_value(n * step) AS density
FROM edges e
LEFT JOIN plotted p ON p.feature = e.feature AND value >= lower_edge AND (value < upper_edge OR is_last)
GROUP BY ALL
