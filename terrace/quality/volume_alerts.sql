WITH daily AS (
    SELECT platform, "timestamp"::DATE AS day, count(*) AS n
    FROM views WHERE "timestamp" IS NOT NULL AND platform IS NOT NULL GROUP BY ALL
), dates AS (
    SELECT DISTINCT platform, day + unnest([0, 1, 2, 3, 4, 5, 6, 7]) AS view_date FROM daily
), levels AS (
    SELECT dates.platform, view_date,
        coalesce(sum(n) FILTER (day = view_date), 0)::BIGINT AS views_count,
        coalesce(sum(n) FILTER (day < view_date), 0)::BIGINT AS prior_week_views
    FROM dates
    JOIN daily ON dates.platform = daily.platform AND day BETWEEN view_date - 7 AND view_date
    WHERE view_date <= (SELECT max(day) FROM daily)
    GROUP BY 1, 2
)
SELECT *, CASE WHEN prior_week_views = 0 THEN 'new'
    WHEN views_count * 14 < prior_week_views THEN 'drop'
    WHEN views_count * 7 > prior_week_views * 2 THEN 'spike' ELSE 'none' END AS alert
FROM levels
