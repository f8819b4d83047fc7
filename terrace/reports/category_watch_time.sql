SELECT date_trunc('week', "timestamp")::DATE AS week_start, category, count(*) AS views_count,
    sum(CASE WHEN seconds_watched IS NULL THEN 0
        ELSE greatest(least(seconds_watched, duration_seconds), 0) END)::BIGINT AS watched_seconds,
    count(*) FILTER (list_count(captions) > 0) AS captioned_views
FROM (
    SELECT * FROM player_views
    QUALIFY row_number() OVER (
        PARTITION BY "timestamp", user_id, platform, course_id, chapter_id ORDER BY report_id DESC
    ) = 1
)
LEFT JOIN chapters USING (course_id, chapter_id)
LEFT JOIN courses USING (course_id)
GROUP BY 1, 2
