WITH zones AS (
    SELECT user_id, time_zone FROM current_members
    WHERE time_zone LIKE '%/%' AND time_zone NOT LIKE 'SystemV/%'
        AND time_zone IN (SELECT name FROM pg_timezone_names())
), local_views AS (
    SELECT coalesce(zones.time_zone, 'UTC') AS time_zone, platform,
        timezone(coalesce(zones.time_zone, 'UTC'), timezone('UTC', "timestamp")) AS clock
    FROM views LEFT JOIN zones USING (user_id)
)
SELECT time_zone, platform,
    CASE WHEN hour(clock) < 12 THEN 'morning'
        WHEN hour(clock) < 17 THEN 'afternoon' ELSE 'evening' END AS part_of_the_day,
    count(*) AS views_count
FROM local_views
GROUP BY ALL
