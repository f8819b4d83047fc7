WITH arrivals AS (
    SELECT "timestamp", user_id, platform, course_id, chapter_id, part_of_the_day,
        min(run_of_three) AS run
    FROM view_rows GROUP BY ALL
)
SELECT course_id, part_of_the_day, count(*) AS views_count, max(load_at_utc) AS load_at_utc
FROM arrivals JOIN run_stamps USING (run)
GROUP BY ALL
