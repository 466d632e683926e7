-- uses: wide_feature_values
SELECT *, row_number() OVER (ORDER BY round(corr, 9) DESC NULLS LAST, feature)::INT AS position
FROM (SELECT feature, count(value) AS cards, nullif(corr(value, target), 'NaN') AS corr
      FROM wide_feature_values JOIN train_cards USING (card_id)
      GROUP BY feature)
