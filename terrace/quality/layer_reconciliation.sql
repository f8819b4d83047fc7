SELECT *
FROM (SELECT part_of_the_day, count(*) AS raw_rows FROM view_rows GROUP BY ALL)
JOIN (SELECT part_of_the_day, count(*) AS distinct_views FROM views GROUP BY ALL)
    USING (part_of_the_day)
JOIN (
    SELECT part_of_the_day, count(*) AS silver_rows,
        count(*) + count(*) FILTER (platform IS NULL AND first_run = 1) AS platform_total,
        count(*) + count(*) FILTER (course_id IS NULL AND first_run = 1) AS course_total
    FROM silver_of_two GROUP BY ALL
) USING (part_of_the_day)
