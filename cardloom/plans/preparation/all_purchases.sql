SELECT 'historical' AS source, * FROM historical_transactions
UNION ALL
SELECT 'new', * FROM new_merchant_transactions
