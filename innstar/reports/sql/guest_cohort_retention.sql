WITH visits AS (
    SELECT guest_id, date_trunc('month', checkin_date)::DATE AS visited,
        min(visited) OVER (PARTITION BY guest_id) AS cohort_month
    FROM booked_stays JOIN calendar ON full_date = checkin_date
), cohorts AS (
    SELECT cohort_month, date_diff('month', cohort_month, visited)::INT AS months_since,
        count(DISTINCT guest_id) AS guests
    FROM visits
    GROUP BY ALL
)
SELECT later.*, later.guests / at_first.guests AS retention
FROM cohorts later
JOIN cohorts at_first ON at_first.cohort_month = later.cohort_month AND at_first.months_since = 0
