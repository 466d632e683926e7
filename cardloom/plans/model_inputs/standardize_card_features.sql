-- uses: continuous_raw_features
SELECT dataset, card_id,
       (COLUMNS(* EXCLUDE (dataset, card_id))
            - avg(if(dataset = 'train', COLUMNS(* EXCLUDE (dataset, card_id)), NULL)) OVER ())
           / (stddev_samp(if(dataset = 'train', COLUMNS(* EXCLUDE (dataset, card_id)), NULL)) OVER () + 1e-7) AS '\0'
FROM continuous_raw_features
