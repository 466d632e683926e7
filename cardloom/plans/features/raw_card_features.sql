-- uses: raw_purchase_summary
SELECT * FROM train_cards JOIN raw_purchase_summary USING (card_id)
