-- One row per train card and numeric raw feature other than a top value; null unless it is finite.
-- uses: raw_card_features
SELECT card_id, cohort, feature, if(isfinite(value), value, NULL) AS value
FROM (SELECT card_id, if(target < -30, 'Outlier', 'Normal') AS cohort,
             COLUMNS('^(target|feature_.|.*_(sum|mean|min|max|std|count|nunique|ratio))$')::DOUBLE AS '\0'
      FROM raw_card_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (card_id, cohort))))
