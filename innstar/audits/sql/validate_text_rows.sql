WITH judged AS (
    SELECT *, concat_ws(',',
        if(room IS NULL, 'room_category_id', NULL), if(posted IS NULL, 'date', NULL),
        if(money IS NULL, 'amount', NULL), if(created IS NULL, 'created_at', NULL)) AS faults
    FROM typed_lines
)
SELECT line_id, faults = '' AS is_valid, faults,
    if(is_valid, room, NULL) AS room_category_id, if(is_valid, posted, NULL) AS date,
    if(is_valid, money, NULL) AS amount, if(is_valid, created, NULL) AS created_at
FROM judged
