-- uses: raw_feature_values
WITH plotted AS (
    SELECT * FROM raw_feature_values WHERE value IS NOT NULL AND (feature = 'target' OR feature LIKE '%mean')
), spreads AS (
    SELECT feature, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth, min(value) AS low, max(value) AS high
    FROM plotted
    GROUP BY feature
    HAVING low < high
), points AS (
    SELECT feature, bandwidth, point::INT AS point,
           low - 3 * bandwidth + point * (high - low + 6 * bandwidth) / 99 AS x
    FROM (SELECT *, unnest(range(100)) AS point FROM spreads)
)
SELECT feature, point, x, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points JOIN plotted USING (feature)
GROUP BY ALL
