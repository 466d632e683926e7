-- uses: raw_card_features
SELECT *,
       card_id IN (SELECT card_id FROM historical_transactions
                   QUALIFY purchase_date >= date_trunc('month', max(purchase_date) OVER ())) AS refreshed
FROM raw_card_features
