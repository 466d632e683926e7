-- uses: all_purchases, clean_merchants
WITH compared AS (
    SELECT source,
           unnest(['category_1', 'merchant_category_id', 'subsector_id']) AS attribute,
           unnest([p.category_1 = m.category_1, p.merchant_category_id = m.merchant_category_id,
                   p.subsector_id = m.subsector_id]) AS same,
           txn_id
    FROM all_purchases p JOIN clean_merchants m USING (merchant_id)
), wanted AS (
    SELECT source, unnest(['category_1', 'merchant_category_id', 'subsector_id']) AS attribute
    FROM (VALUES ('historical'), ('new')) sources(source)
)
SELECT source, attribute,
       count(txn_id) FILTER (same) AS agreeing,
       count(txn_id) FILTER (NOT same) AS differing,
       count(txn_id) FILTER (same IS NULL) AS undecided,
       avg(same::DOUBLE) AS agreement
FROM wanted LEFT JOIN compared USING (source, attribute)
GROUP BY source, attribute
