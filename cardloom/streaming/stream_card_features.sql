-- uses: raw_purchase_summary
SELECT * FROM raw_purchase_summary SEMI JOIN historical_transactions USING (card_id)
