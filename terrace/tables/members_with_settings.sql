SELECT coalesce(m.user_id, s.user_id) AS user_id, age,
    CASE WHEN s.record_id IS NULL THEN m.updated_date ELSE s.updated_date END AS updated_date,
    salary, CASE WHEN s.record_id IS NULL THEN m.plan_name ELSE s.plan_name END AS plan_name,
    newsletter, playback_speed
FROM current_members m
FULL JOIN (
    SELECT * FROM setting_records
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY record_id DESC) = 1
) s ON m.user_id = s.user_id
