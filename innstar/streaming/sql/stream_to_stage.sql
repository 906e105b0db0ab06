SELECT * FROM valid_expenses
SEMI JOIN room_category_dim USING (room_category_id)
SEMI JOIN room_maintenance_type_dim USING (maintenance_type_id)
