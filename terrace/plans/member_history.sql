WITH daily AS (
    SELECT * FROM member_records WHERE user_id IS NOT NULL AND updated_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_date ORDER BY record_id DESC) = 1
), starts AS (
    SELECT * FROM daily
    WINDOW by_date AS (PARTITION BY user_id ORDER BY updated_date)
    QUALIFY row_number() OVER by_date = 1
        OR plan_name IS DISTINCT FROM lag(plan_name) OVER by_date
        OR time_zone IS DISTINCT FROM lag(time_zone) OVER by_date
)
SELECT user_id, updated_date AS valid_from,
    lead(updated_date) OVER (PARTITION BY user_id ORDER BY updated_date) AS valid_to,
    plan_name, time_zone, valid_to IS NULL AS is_current
FROM starts
