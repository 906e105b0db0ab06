WITH postings(line_id, room_category_id, date, amount, created_at) AS (
    SELECT * FROM typed_lines WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT NULL, room_category_id, date, amount, created_at FROM valid_revenue
)
SELECT line_id, amount, (year(date) * 10000 + month(date) * 100 + day(date))::INT AS date_id,
    room_category_id, category_name, valid_from AS room_valid_from
FROM postings JOIN room_versions USING (room_category_id)
WHERE valid_from <= created_at AND (ends_at IS NULL OR created_at < ends_at)
