WITH counted AS (
    SELECT v.*,
        min("timestamp") OVER (PARTITION BY user_id, course_id, chapter_id) AS chapter_first_view
    FROM views v SEMI JOIN chapters USING (course_id, chapter_id)
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), totals AS (
    SELECT course_id, count(*) AS chapters_total FROM chapters GROUP BY ALL
)
SELECT user_id, counted.course_id, min("timestamp") AS first_view, max("timestamp") AS last_view,
    first(chapter_id ORDER BY "timestamp" DESC, chapter_id DESC) AS resume_chapter,
    count(DISTINCT chapter_id) AS chapters_seen, chapters_total,
    CASE WHEN chapters_seen = chapters_total THEN max(chapter_first_view) END AS completed_at
FROM counted JOIN totals ON counted.course_id = totals.course_id
GROUP BY user_id, counted.course_id, chapters_total
