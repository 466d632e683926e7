-- uses: amount_frequency_encode
SELECT if(purchase_amount > 0, 'positive', 'negative') AS side, *
FROM amount_frequency_encode
WHERE counts_dv > 10 AND isfinite(purchase_amount) AND purchase_amount != 0
