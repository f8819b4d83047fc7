WITH active AS (
    SELECT DISTINCT user_id, "timestamp"::DATE AS day
    FROM views WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT view_date,
    count(DISTINCT user_id) FILTER (day = view_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > view_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS view_date FROM active)
JOIN active ON day <= view_date AND day > view_date - 28
GROUP BY ALL
