SELECT platform, part_of_the_day, count(*) AS users_count, load_at_utc
FROM silver_of_two JOIN run_stamps ON run BETWEEN first_run AND 2
WHERE run = 2 OR platform IS NULL
GROUP BY ALL
