WITH kept AS (
    SELECT DISTINCT "timestamp", user_id, platform, course_id, chapter_id, part_of_the_day
    FROM view_rows WHERE run_of_three <> 2
), marked AS (
    SELECT *, coalesce("timestamp" - lag("timestamp") OVER by_time >= INTERVAL 30 MINUTE, true)
        AS opens
    FROM kept WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW by_time AS (PARTITION BY user_id ORDER BY "timestamp")
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY "timestamp") AS session_number
    FROM marked
)
SELECT 'counts' AS gold_table, course_id::VARCHAR AS dimension, part_of_the_day,
    NULL::DATE AS view_date, NULL::TIMESTAMP AS session_start, NULL::TIMESTAMP AS session_end,
    count(*) AS views_count, NULL::BIGINT AS distinct_users
FROM kept GROUP BY course_id, part_of_the_day
UNION ALL
SELECT 'days', platform, part_of_the_day, "timestamp"::DATE, NULL, NULL, count(*),
    count(DISTINCT user_id)
FROM kept WHERE "timestamp" IS NOT NULL GROUP BY 2, 3, 4
UNION ALL
SELECT 'sessions', user_id, NULL, NULL, min("timestamp"), max("timestamp"), count(*), NULL
FROM numbered GROUP BY user_id, session_number
