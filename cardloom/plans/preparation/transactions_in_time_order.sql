SELECT txn_id, row_number() OVER (ORDER BY floor(epoch(purchase_date)), txn_id) AS position, * EXCLUDE (txn_id)
FROM historical_transactions
