SELECT card_id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM (SELECT card_id, if(target < -30, 'Outlier', 'Normal') AS label FROM train_cards)
