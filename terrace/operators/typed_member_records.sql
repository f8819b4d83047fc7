SELECT record_id, raw.user_id AS user_id, age, created_date, updated_date, salary, last_login,
    raw.plan_name AS plan_name, raw.time_zone AS time_zone
FROM member_records
