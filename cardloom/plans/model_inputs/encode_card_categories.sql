-- uses: all_cards, raw_purchase_summary
WITH categories AS (
    SELECT dataset, card_id, COLUMNS('^feature_|_top$') FROM all_cards JOIN raw_purchase_summary USING (card_id)
)
SELECT dataset, card_id,
       if(COLUMNS(* EXCLUDE (dataset, card_id)) IS NULL, 0,
          coalesce(list_position(
              list_sort(list(DISTINCT if(dataset = 'train', COLUMNS(* EXCLUDE (dataset, card_id)), NULL)) OVER ()),
              COLUMNS(* EXCLUDE (dataset, card_id))), 0)) AS '\0'
FROM categories
