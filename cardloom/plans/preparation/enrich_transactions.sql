-- uses: clean_transactions, clean_merchants
SELECT p.* RENAME (category_1 AS category_1_transaction,
                   merchant_category_id AS merchant_category_id_transaction,
                   subsector_id AS subsector_id_transaction),
       m.* EXCLUDE (merchant_id)
           RENAME (category_1 AS category_1_merchant,
                   merchant_category_id AS merchant_category_id_merchant,
                   subsector_id AS subsector_id_merchant)
FROM clean_transactions p
LEFT JOIN clean_merchants m ON p.merchant_id = m.merchant_id
