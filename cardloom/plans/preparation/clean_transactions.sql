-- uses: all_purchases
WITH dated AS (
    SELECT *, purchase_date::DATE AS today, purchase_date::DATE + 1 AS tomorrow FROM all_purchases
), parted AS (
    SELECT * EXCLUDE (purchase_date, today, tomorrow),
           year(today)::INT AS purchase_Year,
           month(today)::INT AS purchase_Month,
           week(today)::INT AS purchase_Week,
           day(today)::INT AS purchase_Day,
           (isodow(today) - 1)::INT AS purchase_Dayofweek,
           dayofyear(today)::INT AS purchase_Dayofyear,
           tomorrow = date_trunc('month', tomorrow) AS purchase_Is_month_end,
           today = date_trunc('month', today) AS purchase_Is_month_start,
           tomorrow = date_trunc('quarter', tomorrow) AS purchase_Is_quarter_end,
           today = date_trunc('quarter', today) AS purchase_Is_quarter_start,
           tomorrow = date_trunc('year', tomorrow) AS purchase_Is_year_end,
           today = date_trunc('year', today) AS purchase_Is_year_start,
           floor(epoch(purchase_date))::BIGINT AS purchase_Elapsed
    FROM dated
)
SELECT *,
       purchase_Elapsed - lag(purchase_Elapsed) OVER by_card AS elapsed_since_last_purchase,
       purchase_Elapsed - lag(purchase_Elapsed) OVER by_merchant AS elapsed_since_last_merch_purchase
FROM parted
WINDOW by_card AS (PARTITION BY source, card_id ORDER BY purchase_Elapsed, txn_id),
       by_merchant AS (PARTITION BY source, card_id, merchant_id ORDER BY purchase_Elapsed, txn_id)
