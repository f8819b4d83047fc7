SELECT table_version, user_id, record_id, plan_name
FROM member_records
JOIN (VALUES (1, 1), (2, 2), (3, 3), (4, 2)) versions(table_version, run) ON run_of_three <= run
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY table_version, user_id ORDER BY run_of_three DESC, record_id DESC
) = 1
