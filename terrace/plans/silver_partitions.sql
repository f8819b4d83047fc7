SELECT view_date, count(*) AS row_count, max(load_at_utc) AS last_load,
    count(*) FILTER (last_run = newest_run) AS last_load_rows
FROM (
    SELECT "timestamp"::DATE AS view_date, last_run,
        max(last_run) OVER (PARTITION BY "timestamp"::DATE) AS newest_run
    FROM silver_of_three
)
JOIN run_stamps ON run = last_run
GROUP BY ALL
