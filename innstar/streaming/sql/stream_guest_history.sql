SELECT guest_id, first_name, last_name, gender, date_of_birth, nationality, country_of_residence,
    valid_from,
    strftime(coalesce(ends_at, '9999-12-31 23:59:59'), '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
    ends_at IS NULL AS is_active
FROM guest_versions
