WITH profiles AS (
    SELECT 'shop_order' AS table_name, count(*) AS row_count,
           (count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT) AS '\0'
    FROM shop_order
    UNION ALL BY NAME
    SELECT 'order_item' AS table_name, count(*) AS row_count,
           (count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT) AS '\0'
    FROM order_item
    UNION ALL BY NAME
    SELECT 'product' AS table_name, count(*) AS row_count,
           (count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT) AS '\0'
    FROM product
    UNION ALL BY NAME
    SELECT 'order_feed' AS table_name, count(*) AS row_count,
           (count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT) AS '\0'
    FROM order_feed
), columns_as_rows AS (
    SELECT *, name IN ('order_date', 'created_at', 'received_at', 'changed_at') AS is_time
    FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (table_name, row_count)))
)
SELECT table_name, name AS column_name, row_count, row_count - value[1] AS null_count, value[2] AS distinct_count,
       if(is_time, strftime(try_cast(value[3] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), value[3]) AS min_value,
       if(is_time, strftime(try_cast(value[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), value[4]) AS max_value
FROM columns_as_rows
