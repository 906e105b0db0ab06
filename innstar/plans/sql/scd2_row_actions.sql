WITH compared AS (
    SELECT *, row_number() OVER so_far AS version_number, lag(g) OVER so_far AS was
    FROM guest_rows g
    WINDOW so_far AS (PARTITION BY guest_id ORDER BY last_update)
)
SELECT guest_id, last_update, version_number,
    CASE WHEN alive AND was.alive THEN if(state = was.state, 'unchanged', 'changed')
         WHEN alive THEN 'opened'
         WHEN was.alive THEN 'closed'
         ELSE 'ignored' END AS action,
    CASE WHEN action = 'changed' THEN concat_ws(',',
        if(first_name <> was.first_name, 'first_name', NULL),
        if(last_name <> was.last_name, 'last_name', NULL),
        if(gender <> was.gender, 'gender', NULL),
        if(date_of_birth <> was.date_of_birth, 'date_of_birth', NULL),
        if(nationality <> was.nationality, 'nationality', NULL),
        if(country_of_residence <> was.country_of_residence, 'country_of_residence', NULL)
    ) END AS changed_columns
FROM compared
