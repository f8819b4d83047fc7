WITH cohorts AS (
    SELECT user_id, date_trunc('week', min(created_date))::DATE AS cohort_week
    FROM member_records WHERE user_id IS NOT NULL AND created_date IS NOT NULL
    GROUP BY user_id
), activity AS (
    SELECT cohort_week, user_id, ("timestamp"::DATE - cohort_week) // 7 AS week_number
    FROM cohorts JOIN views USING (user_id) WHERE "timestamp" >= cohort_week
    UNION ALL
    SELECT cohort_week, NULL, 0 FROM cohorts
)
SELECT cohort_week, week_number::INT AS week_number, cohort_size,
    count(DISTINCT user_id) AS active_members, count(DISTINCT user_id) / cohort_size AS retention
FROM activity
JOIN (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_week)
GROUP BY 1, 2, 3
