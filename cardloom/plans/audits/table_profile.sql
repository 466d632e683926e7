SELECT 'train_cards' AS table_name, count(*) AS row_count, 6 AS column_count,
       count(DISTINCT card_id) AS distinct_cards, NULL::BIGINT AS distinct_merchants
FROM train_cards
UNION ALL
SELECT 'test_cards', count(*), 5, count(DISTINCT card_id), NULL FROM test_cards
UNION ALL
SELECT 'historical_transactions', count(*), 15, count(DISTINCT card_id), count(DISTINCT merchant_id)
FROM historical_transactions
UNION ALL
SELECT 'new_merchant_transactions', count(*), 15, count(DISTINCT card_id), count(DISTINCT merchant_id)
FROM new_merchant_transactions
UNION ALL
SELECT 'merchants', count(*), 23, NULL, count(DISTINCT merchant_id) FROM merchants
