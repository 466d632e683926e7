-- uses: clean_transactions
SELECT card_id, merchant_id, count(*) AS purchases, sum(gap)::BIGINT AS gap_sum, avg(gap::DOUBLE) AS gap_mean,
       min(gap) AS gap_min, max(gap) AS gap_max, stddev_samp(gap) AS gap_std
FROM (SELECT *, elapsed_since_last_merch_purchase AS gap FROM clean_transactions)
WHERE source = 'historical' AND merchant_id IS NOT NULL
GROUP BY card_id, merchant_id
HAVING count(*) > 1
