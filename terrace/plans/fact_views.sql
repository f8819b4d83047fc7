SELECT "timestamp", v.user_id, platform, v.course_id, v.chapter_id,
    "timestamp"::DATE AS view_date, part_of_the_day, category, duration_seconds, plan_name,
    ("timestamp"::DATE - created_date)::INT AS member_days
FROM views v
LEFT JOIN courses ON v.course_id = courses.course_id
LEFT JOIN chapters ON v.course_id = chapters.course_id AND v.chapter_id = chapters.chapter_id
LEFT JOIN current_members m ON v.user_id = m.user_id
