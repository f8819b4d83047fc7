WITH readings AS (
    SELECT 1 AS after_run, *, 1 AS run FROM silver_of_two WHERE first_run = 1
    UNION ALL
    SELECT 2, *, last_run FROM silver_of_two
)
SELECT after_run, "timestamp", user_id, platform, course_id, chapter_id,
    "timestamp"::DATE AS view_date, load_at_utc
FROM readings JOIN run_stamps USING (run)
