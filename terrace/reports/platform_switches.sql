SELECT from_platform, platform AS to_platform, part_of_the_day,
    count(*) AS switches, count(DISTINCT user_id) AS distinct_users
FROM (
    SELECT *, lag(platform) OVER (
        PARTITION BY user_id
        ORDER BY "timestamp", course_id NULLS FIRST, chapter_id NULLS FIRST, platform
    ) AS from_platform
    FROM views WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND platform IS NOT NULL
)
WHERE from_platform <> platform
GROUP BY ALL
