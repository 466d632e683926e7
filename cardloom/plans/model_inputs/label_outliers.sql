SELECT card_id, target, target < -25 AS is_outlier, if(target < -30, 'Outlier', 'Normal') AS outlier
FROM train_cards
