-- uses: all_purchases
SELECT source, txn_id,
       min(txn_id) OVER (PARTITION BY source, card_id, merchant_id, purchase_date,
                                      if(isnan(purchase_amount), NULL, purchase_amount),
                                      installments, month_lag, authorized_flag, category_1, category_2, category_3,
                                      merchant_category_id, subsector_id, city_id, state_id) AS first_txn_id,
       card_id, purchase_date
FROM all_purchases
QUALIFY txn_id > first_txn_id
