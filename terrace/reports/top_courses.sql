SELECT part_of_the_day,
    (row_number() OVER (PARTITION BY part_of_the_day ORDER BY views_count DESC, c.course_id))::INT
        AS course_rank,
    c.course_id, title, views_count,
    views_count / sum(views_count) OVER (PARTITION BY part_of_the_day) AS view_share
FROM (
    SELECT part_of_the_day, course_id, count(*) AS views_count
    FROM views WHERE course_id IS NOT NULL GROUP BY ALL
) c
LEFT JOIN courses ON c.course_id = courses.course_id
QUALIFY course_rank <= 10
