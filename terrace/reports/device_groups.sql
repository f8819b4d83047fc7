WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, nullif(device.device_id, '') AS device_id
    FROM player_views WHERE user_id <> ''
), reachable(user_id, other) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT r.user_id, b.user_id
    FROM reachable r JOIN uses a ON a.user_id = r.other JOIN uses b ON a.device_id = b.device_id
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
