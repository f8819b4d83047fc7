SELECT "timestamp", user_id, platform, course_id, chapter_id, part_of_the_day,
    TIMESTAMP '2025-06-01' AS load_at_utc
FROM (
    SELECT DISTINCT "timestamp", user_id, course_id, chapter_id, part_of_the_day,
        nullif(translate(trim(platform, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS platform,
        nullif(raw."timestamp", ''), nullif(raw.course_id, ''), nullif(raw.chapter_id, '')
    FROM view_rows
)
