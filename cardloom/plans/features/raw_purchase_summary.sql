-- The raw features of every card that is listed or has a historical purchase.
-- uses: all_cards
WITH cards AS (
    SELECT card_id FROM all_cards UNION SELECT card_id FROM historical_transactions
), purchases AS (
    SELECT * REPLACE (if(isnan(purchase_amount), NULL, purchase_amount) AS purchase_amount)
    FROM cards LEFT JOIN historical_transactions USING (card_id)
)
SELECT card_id,
       nullif(coalesce(sum(purchase_amount), 0), 'NaN') AS purchase_amount_sum,
       nullif(avg(purchase_amount), 'NaN') AS purchase_amount_mean,
       min(purchase_amount) AS purchase_amount_min,
       max(purchase_amount) AS purchase_amount_max,
       if(bool_or(isinf(purchase_amount)), NULL,
          stddev_samp(purchase_amount) FILTER (isfinite(purchase_amount))) AS purchase_amount_std,
       count(purchase_amount) AS purchase_amount_count,
       coalesce(sum(installments), 0)::BIGINT AS installments_sum,
       avg(installments::DOUBLE) AS installments_mean,
       min(installments) AS installments_min,
       max(installments) AS installments_max,
       stddev_samp(installments) AS installments_std,
       avg(month_lag::DOUBLE) AS month_lag_mean,
       min(month_lag) AS month_lag_min,
       max(month_lag) AS month_lag_max,
       count(DISTINCT merchant_id) AS merchant_id_nunique,
       count(DISTINCT merchant_category_id) AS merchant_category_id_nunique,
       count(DISTINCT state_id) AS state_id_nunique,
       count(DISTINCT city_id) AS city_id_nunique,
       count(DISTINCT subsector_id) AS subsector_id_nunique,
       avg((authorized_flag = 'Y')::DOUBLE) AS authorized_flag_Y_ratio,
       avg((authorized_flag = 'N')::DOUBLE) AS authorized_flag_N_ratio,
       avg((category_1 = 'Y')::DOUBLE) AS category_1_Y_ratio,
       avg((category_1 = 'N')::DOUBLE) AS category_1_N_ratio,
       avg((category_2 = 1)::DOUBLE) AS category_2_1_ratio,
       avg((category_2 = 2)::DOUBLE) AS category_2_2_ratio,
       avg((category_2 = 3)::DOUBLE) AS category_2_3_ratio,
       avg((category_2 = 4)::DOUBLE) AS category_2_4_ratio,
       avg((category_2 = 5)::DOUBLE) AS category_2_5_ratio,
       avg((category_3 = 'A')::DOUBLE) AS category_3_A_ratio,
       avg((category_3 = 'B')::DOUBLE) AS category_3_B_ratio,
       avg((category_3 = 'C')::DOUBLE) AS category_3_C_ratio,
       mode(authorized_flag ORDER BY authorized_flag) AS authorized_flag_top,
       mode(category_1 ORDER BY category_1) AS category_1_top,
       mode(subsector_id ORDER BY subsector_id) AS subsector_id_top,
       mode(city_id ORDER BY city_id) AS city_id_top,
       mode(state_id ORDER BY state_id) AS state_id_top
FROM purchases
GROUP BY card_id
