SELECT grouping(platform, course_id, part_of_the_day)::INT AS rolled_up,
    platform, course_id, part_of_the_day,
    count(*) AS views_count, count(DISTINCT user_id) AS distinct_users
FROM views
GROUP BY CUBE (platform, course_id, part_of_the_day)
HAVING count(*) > 0
