SELECT course_id, part_of_the_day, count(*) AS views_count, load_at_utc
FROM silver_of_two JOIN run_stamps ON run BETWEEN first_run AND 2
WHERE run = 2 OR course_id IS NULL
GROUP BY ALL
