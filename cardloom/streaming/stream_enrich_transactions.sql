-- uses: enrich_transactions
SELECT * EXCLUDE (source, elapsed_since_last_purchase, elapsed_since_last_merch_purchase)
FROM enrich_transactions
WHERE source = 'new'
