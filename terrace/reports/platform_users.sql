SELECT platform, part_of_the_day, count(*) AS views_count,
    count(DISTINCT user_id) AS distinct_users, count(*) - count(user_id) AS anonymous_views
FROM views
GROUP BY ALL
