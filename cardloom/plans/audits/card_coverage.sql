SELECT CASE WHEN in_train AND in_test THEN 'both' WHEN in_train THEN 'train'
            WHEN in_test THEN 'test' ELSE 'unlisted' END AS listing,
       old_rows IS NOT NULL AS has_historical,
       new_rows IS NOT NULL AS has_new,
       count(*) AS cards,
       coalesce(sum(old_rows), 0)::BIGINT AS historical_purchases,
       coalesce(sum(new_rows), 0)::BIGINT AS new_purchases
FROM (SELECT card_id, true AS in_train FROM train_cards)
FULL JOIN (SELECT card_id, true AS in_test FROM test_cards) USING (card_id)
FULL JOIN (SELECT card_id, count(*) AS old_rows FROM historical_transactions GROUP BY card_id) USING (card_id)
FULL JOIN (SELECT card_id, count(*) AS new_rows FROM new_merchant_transactions GROUP BY card_id) USING (card_id)
GROUP BY ALL
