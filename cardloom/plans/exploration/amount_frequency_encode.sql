SELECT *, if(NOT isnan(purchase_amount), count(*) OVER (PARTITION BY purchase_amount), NULL) AS counts_dv
FROM historical_transactions
