-- uses: all_cards, enrich_transactions
WITH purchases AS (
    SELECT * REPLACE (if(isnan(purchase_amount), NULL, purchase_amount) AS purchase_amount)
    FROM (SELECT DISTINCT card_id, unnest(['historical', 'new']) AS source FROM all_cards)
    LEFT JOIN enrich_transactions USING (card_id, source)
), reals AS (
    SELECT card_id, source,
           nullif(coalesce(sum(COLUMNS(* EXCLUDE (card_id, source))), 0), 'NaN') AS '\0_sum',
           nullif(avg(COLUMNS(* EXCLUDE (card_id, source))), 'NaN') AS '\0_mean',
           min(COLUMNS(* EXCLUDE (card_id, source))) AS '\0_min',
           max(COLUMNS(* EXCLUDE (card_id, source))) AS '\0_max',
           if(bool_or(isinf(COLUMNS(* EXCLUDE (card_id, source)))), NULL,
              stddev_samp(nullif(nullif(COLUMNS(* EXCLUDE (card_id, source)), 'inf'), '-inf'))) AS '\0_std'
    FROM (SELECT card_id, source, purchase_amount, COLUMNS('^(numerical|avg)_') FROM purchases)
    GROUP BY card_id, source
), integers AS (
    SELECT card_id, source,
           coalesce(sum(COLUMNS(* EXCLUDE (card_id, source, month_lag))), 0)::BIGINT AS '\0_sum',
           avg(COLUMNS(* EXCLUDE (card_id, source))::DOUBLE) AS '\0_mean',
           min(COLUMNS(* EXCLUDE (card_id, source))) AS '\0_min',
           max(COLUMNS(* EXCLUDE (card_id, source))) AS '\0_max',
           stddev_samp(COLUMNS(* EXCLUDE (card_id, source, month_lag))) AS '\0_std'
    FROM (SELECT card_id, source, installments, month_lag, COLUMNS('^(active_months|elapsed)_') FROM purchases)
    GROUP BY card_id, source
), distinct_counts AS (
    SELECT card_id, source, count(DISTINCT COLUMNS(* EXCLUDE (card_id, source))) AS '\0_nunique'
    FROM (SELECT card_id, source, COLUMNS('^(merchant|subsector|city|state|most_recent)_') FROM purchases)
    GROUP BY card_id, source
), shares AS (
    SELECT card_id, source,
           avg((COLUMNS('^(authorized_flag|category_1_.*|category_4)$') = 'Y')::DOUBLE) AS '\0_Y_ratio',
           avg((COLUMNS('^(authorized_flag|category_1_.*|category_4)$') = 'N')::DOUBLE) AS '\0_N_ratio',
           avg((COLUMNS('^(category_1_merchant|category_4)$') = 'Both')::DOUBLE) AS '\0_Both_ratio',
           avg((category_2 = 1)::DOUBLE) AS category_2_1_ratio,
           avg((category_2 = 2)::DOUBLE) AS category_2_2_ratio,
           avg((category_2 = 3)::DOUBLE) AS category_2_3_ratio,
           avg((category_2 = 4)::DOUBLE) AS category_2_4_ratio,
           avg((category_2 = 5)::DOUBLE) AS category_2_5_ratio,
           avg((COLUMNS('^(category_3|most_recent_.*)$') = 'A')::DOUBLE) AS '\0_A_ratio',
           avg((COLUMNS('^(category_3|most_recent_.*)$') = 'B')::DOUBLE) AS '\0_B_ratio',
           avg((COLUMNS('^(category_3|most_recent_.*)$') = 'C')::DOUBLE) AS '\0_C_ratio',
           avg((COLUMNS('^most_recent_.*$') = 'D')::DOUBLE) AS '\0_D_ratio',
           avg((COLUMNS('^most_recent_.*$') = 'E')::DOUBLE) AS '\0_E_ratio',
           avg(COLUMNS('^purchase_Is_month_.*$')::DOUBLE) AS '\0_True_ratio',
           avg((NOT COLUMNS('^purchase_Is_month_.*$'))::DOUBLE) AS '\0_False_ratio',
           avg((purchase_Year = 2017)::DOUBLE) AS purchase_Year_2017_ratio,
           avg((purchase_Year = 2018)::DOUBLE) AS purchase_Year_2018_ratio
    FROM purchases
    GROUP BY card_id, source
), tops AS (
    SELECT card_id, source, list_mode(list_sort(list(COLUMNS(* EXCLUDE (card_id, source))))) AS '\0_top'
    FROM (SELECT card_id, source, authorized_flag, COLUMNS('^(category|subsector|city|state|most_recent)_'),
                 COLUMNS('^purchase_(Year|Month|Week|Day|Dayofweek)$')
          FROM purchases)
    GROUP BY card_id, source
), summary AS (
    SELECT * FROM reals NATURAL JOIN integers NATURAL JOIN distinct_counts NATURAL JOIN shares NATURAL JOIN tops
), historical_features AS (
    SELECT * EXCLUDE (source) FROM summary WHERE source = 'historical'
), new_features AS (
    SELECT card_id,
           COLUMNS(lambda name: name NOT IN ('card_id', 'source') AND name NOT LIKE '%last_merch%') AS 'merch_\0'
    FROM summary
    WHERE source = 'new'
), cards AS (
    SELECT * EXCLUDE (first_active_month),
           year(first_active_month)::INT AS first_active_monthYear,
           month(first_active_month)::INT AS first_active_monthMonth,
           week(first_active_month)::INT AS first_active_monthWeek,
           (first_active_month = date_trunc('quarter', first_active_month)) IS TRUE
               AS first_active_monthIs_quarter_start,
           (first_active_month = date_trunc('year', first_active_month)) IS TRUE
               AS first_active_monthIs_year_start,
           epoch(first_active_month)::BIGINT AS first_active_monthElapsed
    FROM all_cards
)
SELECT * FROM cards JOIN historical_features USING (card_id) JOIN new_features USING (card_id)
