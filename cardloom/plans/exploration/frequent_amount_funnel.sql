-- uses: amount_frequency_encode
SELECT side,
       count(txn_id) AS purchases,
       count(DISTINCT purchase_amount) FILTER (counts_dv > 0) AS amounts,
       count(txn_id) FILTER (counts_dv > 10) AS frequent_purchases,
       count(DISTINCT purchase_amount) FILTER (counts_dv > 10) AS frequent_amounts
FROM (VALUES ('positive', 1), ('negative', -1), ('zero', 0), ('missing', NULL)) sides(side, amount_sign)
LEFT JOIN amount_frequency_encode
       ON amount_sign IS NOT DISTINCT FROM sign(if(isnan(purchase_amount), NULL, purchase_amount))
GROUP BY side
