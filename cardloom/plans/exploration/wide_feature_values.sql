-- One row per train card and wide feature that is not text; null unless it is finite.
-- uses: card_features
SELECT card_id, feature, if(isfinite(value), value, NULL) AS value
FROM (SELECT card_id,
             COLUMNS(lambda name: NOT regexp_matches(name, '^card_id|(flag|category_[134].*|range)_top'))::DOUBLE
                 AS '\0'
      FROM card_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (card_id))))
