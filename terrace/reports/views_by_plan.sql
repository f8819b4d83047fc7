WITH daily_records AS (
    SELECT * FROM member_records WHERE user_id IS NOT NULL AND updated_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_date ORDER BY record_id DESC) = 1
), periods AS (
    SELECT *, lead(updated_date) OVER (PARTITION BY user_id ORDER BY updated_date) AS next_date
    FROM daily_records
)
SELECT record_id IS NOT NULL AS has_record, plan_name, part_of_the_day,
    count(*) AS views_count, count(DISTINCT v.user_id) AS distinct_users
FROM views v
LEFT JOIN periods p ON v.user_id = p.user_id AND "timestamp"::DATE >= updated_date
    AND "timestamp"::DATE < coalesce(next_date, DATE 'infinity')
GROUP BY ALL
