-- uses: all_purchases, clean_merchants
SELECT source, status, count(*) AS purchases, count(DISTINCT card_id) AS cards,
       count(DISTINCT merchant_id) AS merchant_ids, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (SELECT *,
             CASE WHEN merchant_id IS NULL THEN 'no_id'
                  WHEN merchant_id IN (SELECT merchant_id FROM clean_merchants) THEN 'matched'
                  WHEN merchant_id IN (SELECT merchant_id FROM merchants) THEN 'dropped'
                  ELSE 'unknown' END AS status
      FROM all_purchases)
GROUP BY source, status
