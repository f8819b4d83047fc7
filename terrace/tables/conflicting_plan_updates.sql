SELECT *
FROM (SELECT user_id, count(*) AS source_rows FROM raw_member_settings GROUP BY ALL)
JOIN (
    SELECT user_id, first(plan_name ORDER BY record_id DESC) AS stored_plan_name
    FROM raw_members GROUP BY user_id
) USING (user_id)
WHERE source_rows > 1
