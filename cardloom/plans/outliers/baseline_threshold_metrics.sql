WITH cards AS (
    SELECT target < -25 AS actual, count(*) FILTER (authorized_flag = 'N') AS declined,
           count(authorized_flag) AS decided
    FROM train_cards LEFT JOIN historical_transactions USING (card_id)
    GROUP BY card_id, target
), trials AS (
    SELECT *, 100 * declined > threshold_percent * decided AS flagged
    FROM (SELECT *, unnest(range(0, 100, 10))::INT AS threshold_percent FROM cards)
)
SELECT threshold_percent,
       count(*) FILTER (actual AND flagged) AS tp,
       count(*) FILTER (NOT actual AND flagged) AS fp,
       count(*) FILTER (actual AND NOT flagged) AS fn,
       count(*) FILTER (NOT actual AND NOT flagged) AS tn,
       (tp + tn) / count(*) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall
FROM trials
GROUP BY threshold_percent
