-- uses: clean_merchants
SELECT merchant_id, most_recent_sales_range, most_recent_purchases_range,
       nullif(coalesce(sum(amount), 0), 'NaN') AS purchase_amount_sum,
       nullif(avg(amount), 'NaN') AS purchase_amount_mean,
       min(amount) AS purchase_amount_min,
       max(amount) AS purchase_amount_max,
       if(bool_or(isinf(amount)), NULL, stddev_samp(amount) FILTER (isfinite(amount))) AS purchase_amount_std,
       count(amount) AS purchase_amount_count,
       count(DISTINCT card_id) AS card_id_nunique,
       mode(p.merchant_category_id ORDER BY p.merchant_category_id) AS merchant_category_id_top,
       mode(city_id ORDER BY city_id) AS city_id_top,
       avg((authorized_flag = 'Y')::DOUBLE) AS authorized_flag_Y_ratio
FROM clean_merchants
LEFT JOIN (SELECT *, if(isnan(purchase_amount), NULL, purchase_amount) AS amount
           FROM historical_transactions) p USING (merchant_id)
GROUP BY merchant_id, most_recent_sales_range, most_recent_purchases_range
