SELECT min(target) AS target_min, max(target) AS target_max,
       1.2 * min(target) AS lower_bound, 1.2 * max(target) AS upper_bound
FROM train_cards
