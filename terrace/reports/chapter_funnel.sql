WITH seen AS (
    SELECT DISTINCT user_id, c.course_id, c.chapter_id
    FROM views JOIN chapters c USING (course_id, chapter_id) WHERE user_id IS NOT NULL
), first_gaps AS (
    SELECT user_id, course_id, min(chapter_id) AS gap
    FROM (SELECT DISTINCT user_id, course_id FROM seen)
    JOIN chapters USING (course_id)
    ANTI JOIN seen USING (user_id, course_id, chapter_id)
    GROUP BY ALL
), counts AS (
    SELECT course_id, chapter_id, count(user_id) AS viewers,
        count(user_id) FILTER (gap IS NULL OR gap > chapter_id) AS unbroken_viewers
    FROM chapters
    LEFT JOIN seen USING (course_id, chapter_id)
    LEFT JOIN first_gaps USING (user_id, course_id)
    GROUP BY course_id, chapter_id
)
SELECT *, unbroken_viewers / nullif(arg_min(viewers, chapter_id) OVER (PARTITION BY course_id), 0)
    AS unbroken_share
FROM counts
