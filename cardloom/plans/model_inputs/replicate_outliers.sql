SELECT *, target < -25 AS is_outlier, unnest(range(if(target < -25, 11, 1)))::INT AS copy_no
FROM train_cards
