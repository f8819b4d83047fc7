SELECT "timestamp", user_id, platform, course_id, chapter_id, TIMESTAMP '2025-06-01' AS load_at_utc
FROM views
