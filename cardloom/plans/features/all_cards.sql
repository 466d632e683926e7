SELECT 'train' AS dataset, * FROM train_cards
UNION ALL BY NAME
SELECT 'test' AS dataset, * FROM test_cards
