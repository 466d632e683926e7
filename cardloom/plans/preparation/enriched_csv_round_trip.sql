-- uses: enrich_transactions
SELECT * REPLACE (nullif(card_id, '') AS card_id,
                  nullif(merchant_id, '') AS merchant_id,
                  if(isnan(purchase_amount), NULL, purchase_amount) AS purchase_amount,
                  nullif(authorized_flag, '') AS authorized_flag,
                  nullif(category_1_transaction, '') AS category_1_transaction,
                  nullif(category_3, '') AS category_3)
FROM enrich_transactions
