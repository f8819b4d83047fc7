SELECT run AS table_version, platform, part_of_the_day, count(*) AS users_count
FROM silver_of_three JOIN run_stamps ON run >= first_run
WHERE run IN (1, 3)
GROUP BY ALL
