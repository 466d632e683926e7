-- uses: recurring_purchases
SELECT purchase_amount, side, count(*) AS purchases FROM recurring_purchases GROUP BY ALL
