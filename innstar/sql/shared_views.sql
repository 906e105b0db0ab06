WITH
-- Valid rows: no null and no negative number.
valid_guests AS (SELECT * FROM guests_dim WHERE COLUMNS(*) IS NOT NULL),
valid_rooms AS (
    SELECT * FROM room_category_dim WHERE COLUMNS(*) IS NOT NULL AND current_price >= 0
),
valid_types AS (
    SELECT * FROM room_maintenance_type_dim WHERE COLUMNS(*) IS NOT NULL AND current_price >= 0
),
valid_states AS (
    SELECT * FROM booking_dim WHERE COLUMNS(*) IS NOT NULL AND expected_length_of_stay >= 0
),
valid_bookings AS (SELECT * FROM booking_fact WHERE COLUMNS(*) IS NOT NULL),
valid_stays AS (
    SELECT * FROM stay_fact
    WHERE COLUMNS(*) IS NOT NULL
      AND least(days_late, days_extend, rating, total_paid, total_nights) >= 0
),
valid_revenue AS (SELECT * FROM revenue_fact WHERE COLUMNS(*) IS NOT NULL AND amount >= 0),
valid_expenses AS (
    SELECT * FROM maintenance_expense_fact WHERE COLUMNS(*) IS NOT NULL AND amount >= 0
),
valid_arrivals AS (
    SELECT * FROM arrivals
    WHERE COLUMNS(*) IS NOT NULL AND least(arrival_id, days_late, days_extend, rating) >= 0
),

-- One dimension row per key and change time.
guest_changes AS (
    SELECT * FROM valid_guests g
    QUALIFY row_number() OVER (PARTITION BY guest_id, last_update ORDER BY load_dttm DESC, g DESC) = 1
),
room_changes AS (
    SELECT * FROM valid_rooms r
    QUALIFY row_number() OVER (
        PARTITION BY room_category_id, last_update ORDER BY load_dttm DESC, r DESC) = 1
),
type_changes AS (
    SELECT * FROM valid_types t
    QUALIFY row_number() OVER (
        PARTITION BY maintenance_type_id, last_update ORDER BY load_dttm DESC, t DESC) = 1
),

-- A row is alive if it is active and no inactive row so far has followed an active one.
guest_rows AS (
    SELECT *,
        is_active_in_source AND (
            max(last_update) FILTER (NOT is_active_in_source) OVER so_far
            > min(last_update) FILTER (is_active_in_source) OVER so_far) IS NOT TRUE AS alive,
        (first_name, last_name, gender, date_of_birth, nationality, country_of_residence) AS state
    FROM guest_changes
    WINDOW so_far AS (PARTITION BY guest_id ORDER BY last_update)
),
room_rows AS (
    SELECT *,
        is_active_in_source AND (
            max(last_update) FILTER (NOT is_active_in_source) OVER so_far
            > min(last_update) FILTER (is_active_in_source) OVER so_far) IS NOT TRUE AS alive,
        (category_name, current_price) AS state
    FROM room_changes
    WINDOW so_far AS (PARTITION BY room_category_id ORDER BY last_update)
),
type_rows AS (
    SELECT *,
        is_active_in_source AND (
            max(last_update) FILTER (NOT is_active_in_source) OVER so_far
            > min(last_update) FILTER (is_active_in_source) OVER so_far) IS NOT TRUE AS alive,
        (type, current_price, additional_info) AS state
    FROM type_changes
    WINDOW so_far AS (PARTITION BY maintenance_type_id ORDER BY last_update)
),

-- A version begins at a living row that differs from the one before, and ends at the next such row.
guest_versions AS (
    SELECT *, last_update AS valid_from,
        lead(last_update) OVER (PARTITION BY guest_id ORDER BY last_update) AS ends_at
    FROM (
        SELECT * FROM guest_rows
        QUALIFY (alive, state) IS DISTINCT FROM
            lag((alive, state)) OVER (PARTITION BY guest_id ORDER BY last_update)
    )
    QUALIFY alive
),
room_versions AS (
    SELECT *, last_update AS valid_from,
        lead(last_update) OVER (PARTITION BY room_category_id ORDER BY last_update) AS ends_at
    FROM (
        SELECT * FROM room_rows
        QUALIFY (alive, state) IS DISTINCT FROM
            lag((alive, state)) OVER (PARTITION BY room_category_id ORDER BY last_update)
    )
    QUALIFY alive
),
type_versions AS (
    SELECT *, last_update AS valid_from,
        lead(last_update) OVER (PARTITION BY maintenance_type_id ORDER BY last_update) AS ends_at
    FROM (
        SELECT * FROM type_rows
        QUALIFY (alive, state) IS DISTINCT FROM
            lag((alive, state)) OVER (PARTITION BY maintenance_type_id ORDER BY last_update)
    )
    QUALIFY alive
),

-- Facts whose dimensions were all alive when they were created.
loaded_bookings AS (
    SELECT b.*, g.nationality, g.country_of_residence, r.category_name, r.current_price
    FROM valid_bookings b
    ASOF JOIN guest_rows g ON b.guest_id = g.guest_id AND b.created_at >= g.last_update
    ASOF JOIN room_rows r ON b.room_category_id = r.room_category_id AND b.created_at >= r.last_update
    WHERE g.alive AND r.alive
),
loaded_revenue AS (
    SELECT f.*, r.category_name
    FROM valid_revenue f
    ASOF JOIN room_rows r ON f.room_category_id = r.room_category_id AND f.created_at >= r.last_update
    WHERE r.alive
),
loaded_expenses AS (
    SELECT f.*, r.category_name, t.type
    FROM valid_expenses f
    ASOF JOIN room_rows r ON f.room_category_id = r.room_category_id AND f.created_at >= r.last_update
    ASOF JOIN type_rows t
        ON f.maintenance_type_id = t.maintenance_type_id AND f.created_at >= t.last_update
    WHERE r.alive AND t.alive
),
booked_stays AS (
    SELECT b.*, s.days_late, s.days_extend, s.rating, s.total_paid, s.total_nights
    FROM valid_stays s JOIN loaded_bookings b ON s.booking_id = b.booking_id
),

-- One row per key: the last delivered, the last changed or the last entered.
delivered_states AS (
    SELECT * FROM valid_states s
    QUALIFY row_number() OVER (
        PARTITION BY booking_id ORDER BY load_dttm DESC, last_update DESC, s DESC) = 1
),
current_states AS (
    SELECT * FROM valid_states s
    QUALIFY row_number() OVER (
        PARTITION BY booking_id ORDER BY last_update DESC, load_dttm DESC, s DESC) = 1
),
current_guests AS (
    SELECT * FROM guest_changes QUALIFY last_update = max(last_update) OVER (PARTITION BY guest_id)
),
current_rooms AS (
    SELECT * FROM room_changes
    QUALIFY last_update = max(last_update) OVER (PARTITION BY room_category_id)
),
current_types AS (
    SELECT * FROM type_changes
    QUALIFY last_update = max(last_update) OVER (PARTITION BY maintenance_type_id)
),
latest_bookings AS (
    SELECT * FROM valid_bookings b
    QUALIFY row_number() OVER (
        PARTITION BY booking_id ORDER BY created_at DESC, load_dttm DESC, b DESC) = 1
),

-- The text feed's fields as typed values; null for any that is not one.
trimmed_lines AS (
    SELECT line_id, room_category_id AS room,
        trim(date, ' ') AS d, trim(amount, ' ') AS a, trim(created_at, ' ') AS t
    FROM revenue_text
),
typed_lines AS (
    SELECT line_id, room,
        CASE WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d') AND d >= '0001'
            THEN try_cast(d AS DATE) END AS posted,
        CASE WHEN regexp_full_match(a, '\+?\d+(\.\d+)?|-0+(\.0+)?')
            THEN try_cast(round(try_cast(regexp_extract(a, '\d+(\.\d{1,3})?') AS DECIMAL(30, 3)), 2)
                AS DECIMAL(12, 2)) END AS money,
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?')
                AND t >= '0001' AND t[12:13] < '24'
            THEN try_cast(t AS TIMESTAMP) END AS created
    FROM trimmed_lines
),

calendar AS (
    SELECT d::DATE AS full_date,
        rpad(monthname(d), 9, ' ') AS month_name,
        isodow(d) > 5 AS is_weekend,
        CASE WHEN month(d) BETWEEN 3 AND 5 THEN 'Spring'
             WHEN month(d) BETWEEN 6 AND 8 THEN 'Summer'
             WHEN month(d) BETWEEN 9 AND 11 THEN 'Autumn'
             ELSE 'Winter' END AS season
    FROM range(DATE '2020-01-01', DATE '2028-01-01', INTERVAL 1 DAY) days(d)
)
