SELECT "timestamp"::DATE AS view_date, count(*) AS views_count,
    count(*) - count(course_id) AS null_course_views,
    null_course_views * 20 <= views_count AS passed,
    count(DISTINCT {course: course_id, part: part_of_the_day}) AS staged_rows,
    CASE WHEN passed THEN staged_rows ELSE 0 END AS published_rows
FROM views
WHERE "timestamp" IS NOT NULL
GROUP BY 1
