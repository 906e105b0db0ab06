WITH counts(table_name, source_rows, with_parents, also_valid, loaded_rows) AS (
    SELECT 'booking_fact',
        (SELECT count(*) FROM booking_fact),
        (SELECT count(*) FROM booking_fact
            SEMI JOIN guests_dim USING (guest_id)
            SEMI JOIN room_category_dim USING (room_category_id)),
        (SELECT count(*) FROM valid_bookings
            SEMI JOIN guests_dim USING (guest_id)
            SEMI JOIN room_category_dim USING (room_category_id)),
        (SELECT count(*) FROM loaded_bookings)
    UNION ALL
    SELECT 'stay_fact',
        (SELECT count(*) FROM stay_fact),
        (SELECT count(*) FROM stay_fact),
        (SELECT count(*) FROM valid_stays),
        (SELECT count(*) FROM valid_stays)
    UNION ALL
    SELECT 'revenue_fact',
        (SELECT count(*) FROM revenue_fact),
        (SELECT count(*) FROM revenue_fact
            SEMI JOIN room_category_dim USING (room_category_id)),
        (SELECT count(*) FROM valid_revenue
            SEMI JOIN room_category_dim USING (room_category_id)),
        (SELECT count(*) FROM loaded_revenue)
    UNION ALL
    SELECT 'maintenance_expense_fact',
        (SELECT count(*) FROM maintenance_expense_fact),
        (SELECT count(*) FROM maintenance_expense_fact
            SEMI JOIN room_category_dim USING (room_category_id)
            SEMI JOIN room_maintenance_type_dim USING (maintenance_type_id)),
        (SELECT count(*) FROM valid_expenses
            SEMI JOIN room_category_dim USING (room_category_id)
            SEMI JOIN room_maintenance_type_dim USING (maintenance_type_id)),
        (SELECT count(*) FROM loaded_expenses)
)
SELECT table_name, source_rows,
    source_rows - with_parents AS orphan_rows,
    with_parents - also_valid AS invalid_rows,
    also_valid - loaded_rows AS unmatched_rows,
    loaded_rows
FROM counts
