WITH names AS (
    SELECT unnest(['user_id', 'age', 'created_date', 'updated_date', 'salary', 'last_login',
        'plan_name', 'time_zone']) AS column_name
), cells AS (
    SELECT column_name, cell, count(*) OVER (PARTITION BY column_name, cell) AS copies
    FROM raw_members UNPIVOT (cell FOR column_name IN (
        user_id, age, created_date, updated_date, salary, last_login, plan_name, time_zone))
    WHERE cell <> ''
)
SELECT column_name, (SELECT count(*) FROM raw_members) AS row_count,
    (SELECT count(*) FROM raw_members) - count(cell) AS missing_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length,
    first(cell ORDER BY copies DESC, cell) AS top_value, coalesce(max(copies), 0) AS top_count,
    count(read_int(cell)) AS int_count, count(read_decimal(cell)) AS decimal_count
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
