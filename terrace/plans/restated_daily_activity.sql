WITH arrivals AS (
    SELECT "timestamp", user_id, platform, course_id, chapter_id, part_of_the_day,
        min(run_of_three) AS run
    FROM view_rows GROUP BY ALL
)
SELECT "timestamp"::DATE AS view_date, platform, part_of_the_day,
    count(*) AS views_count, count(DISTINCT user_id) AS distinct_users,
    max(max(load_at_utc)) OVER (PARTITION BY "timestamp"::DATE) AS load_at_utc
FROM arrivals JOIN run_stamps USING (run)
WHERE "timestamp" IS NOT NULL
GROUP BY "timestamp"::DATE, platform, part_of_the_day
