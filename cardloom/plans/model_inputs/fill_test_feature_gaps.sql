-- uses: process_data
SELECT card_id,
       coalesce(first_active_monthYear, 2017) AS first_active_monthYear,
       coalesce(first_active_monthMonth, 12) AS first_active_monthMonth,
       coalesce(first_active_monthWeek, 44) AS first_active_monthWeek,
       coalesce(COLUMNS('^(numerical|avg|active)_.*_std$'),
                avg(COLUMNS('^(numerical|avg|active)_.*_std$')) OVER ()) AS '\0'
FROM process_data
WHERE dataset = 'test'
