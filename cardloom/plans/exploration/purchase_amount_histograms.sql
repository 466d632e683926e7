-- uses: recurring_purchases
WITH spreads AS (
    SELECT side, min(purchase_amount) AS smallest, max(purchase_amount) AS largest,
           stddev_pop(purchase_amount) * cbrt(24 * sqrt(pi()) / count(*)) AS width
    FROM recurring_purchases
    GROUP BY side
), layouts AS (
    SELECT side, if(smallest = largest, smallest - 0.5, smallest) AS low,
           if(smallest = largest, largest + 0.5, largest) AS high,
           if(smallest = largest, 1, ceil((largest - smallest) / width))::INT AS bins
    FROM spreads
), edges AS (
    SELECT side, bin::INT AS bin, bin = bins - 1 AS is_last, low + bin * ((high - low) / bins) AS lower_edge,
           if(is_last, high, low + (bin + 1) * ((high - low) / bins)) AS upper_edge
    FROM (SELECT *, unnest(range(bins)) AS bin FROM layouts)
)
SELECT e.side, bin, lower_edge, upper_edge, count(txn_id) AS purchases
FROM edges e
LEFT JOIN recurring_purchases p
       ON p.side = e.side AND purchase_amount >= lower_edge AND (purchase_amount < upper_edge OR is_last)
GROUP BY ALL
