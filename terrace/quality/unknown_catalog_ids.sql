SELECT v.course_id, v.chapter_id,
    CASE WHEN v.course_id IS NULL THEN 'no_course'
        WHEN courses.course_id IS NULL THEN 'unknown_course'
        WHEN v.chapter_id IS NULL THEN 'no_chapter'
        ELSE 'unknown_chapter' END AS problem,
    count(*) AS views_count, count(DISTINCT user_id) AS distinct_users,
    min("timestamp") AS first_seen
FROM views v
LEFT JOIN courses ON v.course_id = courses.course_id
LEFT JOIN chapters ON v.course_id = chapters.course_id AND v.chapter_id = chapters.chapter_id
WHERE courses.course_id IS NULL OR chapters.course_id IS NULL
GROUP BY ALL
