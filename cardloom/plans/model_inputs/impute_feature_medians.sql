-- uses: continuous_raw_features
SELECT dataset, card_id,
       coalesce(COLUMNS(* EXCLUDE (dataset, card_id)),
                median(if(dataset = 'train', COLUMNS(* EXCLUDE (dataset, card_id)), NULL)) OVER (), 0) AS '\0',
       COLUMNS('^.*_(mean|min|max|std|ratio)$') IS NULL
           AND bool_or(dataset = 'train' AND COLUMNS('^.*_(mean|min|max|std|ratio)$') IS NULL) OVER () AS '\0_na'
FROM continuous_raw_features
