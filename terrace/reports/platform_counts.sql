SELECT platform, part_of_the_day, count(*) AS users_count FROM views GROUP BY ALL
