WITH cells AS (
    UNPIVOT (SELECT card_id, authorized_flag, category_1, category_2::VARCHAR AS category_2, category_3
             FROM historical_transactions)
    ON COLUMNS(* EXCLUDE (card_id)) INTO NAME column_name VALUE value
), counts AS (
    SELECT card_id, column_name, value, count(*) AS purchases FROM cells GROUP BY ALL
), totals AS (
    SELECT card_id, column_name, count(*) AS total FROM cells GROUP BY ALL
), wanted AS (
    SELECT card_id, unnest((SELECT list(DISTINCT struct_pack(column_name, value)) FROM cells), recursive := true)
    FROM train_cards
)
SELECT card_id, column_name, value, coalesce(purchases, 0) / total AS ratio
FROM wanted
LEFT JOIN totals USING (card_id, column_name)
LEFT JOIN counts USING (card_id, column_name, value)
