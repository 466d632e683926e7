-- uses: raw_card_features
WITH numbers AS (
    SELECT card_id,
           nullif(nullif(COLUMNS(* EXCLUDE (card_id, first_active_month, target, authorized_flag_top,
                                            category_1_top))::DOUBLE, 'inf'), '-inf') AS '\0'
    FROM raw_card_features
)
SELECT card_id, coalesce(COLUMNS(* EXCLUDE (card_id)), avg(COLUMNS(* EXCLUDE (card_id))) OVER (), 0) AS '\0'
FROM numbers
