-- An empty table is given one row of nulls, which has no delivery time and so is not counted.
WITH cells AS (
    SELECT 'guests_dim' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN guests_dim t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (load_dttm)))
    UNION ALL
    SELECT 'room_category_dim' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN room_category_dim t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (load_dttm)))
    UNION ALL
    SELECT 'room_maintenance_type_dim' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN room_maintenance_type_dim t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (load_dttm)))
    UNION ALL
    SELECT 'booking_dim' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN booking_dim t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (load_dttm)))
    UNION ALL
    SELECT 'booking_fact' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN booking_fact t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (load_dttm)))
    UNION ALL
    SELECT 'stay_fact' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN stay_fact t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (load_dttm)))
    UNION ALL
    SELECT 'revenue_fact' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN revenue_fact t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (load_dttm)))
    UNION ALL
    SELECT 'maintenance_expense_fact' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN maintenance_expense_fact t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (load_dttm)))
)
SELECT table_name, column_name,
    count(load_dttm) AS row_count,
    count(load_dttm) - count(cell) AS null_count,
    count(*) FILTER (try_cast(cell AS DOUBLE) < 0 AND column_name IN (
        'current_price', 'expected_length_of_stay', 'days_late', 'days_extend', 'rating',
        'total_paid', 'total_nights', 'amount')) AS negative_count,
    count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY table_name, column_name
