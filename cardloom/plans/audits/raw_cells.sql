-- Every cell of the raw tables as text, and as a double if its column is numeric.
WITH cells AS (
    SELECT 'train_cards' AS table_name, *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM train_cards)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'test_cards' AS table_name, *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM test_cards)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'historical_transactions' AS table_name, *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM historical_transactions)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'new_merchant_transactions' AS table_name, *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM new_merchant_transactions)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'merchants' AS table_name, *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM merchants)
          ON COLUMNS(*))
)
SELECT table_name, name AS column_name,
       if(value[1] = 'DOUBLE', nullif(try_cast(value[2] AS DOUBLE) + 0, 'NaN')::VARCHAR, value[2]) AS content,
       if(value[1] IN ('INTEGER', 'BIGINT', 'DOUBLE'), try_cast(value[2] AS DOUBLE), NULL) AS number
FROM cells
