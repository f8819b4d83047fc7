WITH weekly AS (
    SELECT date_trunc('week', "timestamp")::DATE AS week_start, course_id,
        count(DISTINCT user_id) AS viewers
    FROM views WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND course_id IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(p.viewers, 0) AS previous_viewers,
        w.viewers - coalesce(p.viewers, 0) AS gain
    FROM weekly w
    LEFT JOIN weekly p ON p.course_id = w.course_id AND p.week_start = w.week_start - 7
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, course_id))::INT AS trend_rank,
    course_id, viewers, previous_viewers, gain
FROM gains
WHERE gain > 0
QUALIFY trend_rank <= 10
