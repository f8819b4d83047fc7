SELECT course_id, part_of_the_day, count(*) AS views_count FROM views GROUP BY ALL
