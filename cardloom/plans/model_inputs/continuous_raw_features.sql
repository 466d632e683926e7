-- The statistics and shares of all cards as doubles; null unless they are finite.
-- uses: all_cards, raw_purchase_summary
SELECT dataset, card_id,
       nullif(nullif(COLUMNS('^.*_(sum|mean|min|max|std|count|nunique|ratio)$')::DOUBLE, 'inf'), '-inf') AS '\0'
FROM all_cards JOIN raw_purchase_summary USING (card_id)
