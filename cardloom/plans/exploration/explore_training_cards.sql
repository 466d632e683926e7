-- uses: feature_correlation_matrix
SELECT col_a AS feature, cards, corr,
       row_number() OVER (ORDER BY round(corr, 9) DESC NULLS LAST, col_a)::INT AS position
FROM feature_correlation_matrix
WHERE col_b = 'target'
