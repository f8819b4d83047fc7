WITH verdicts AS (
    SELECT landed_at::DATE AS landed_date, unnest([
        {rule_name: 'timestamp_missing', failed: coalesce(raw."timestamp", '') = ''},
        {rule_name: 'user_id_missing', failed: user_id IS NULL},
        {rule_name: 'platform_missing', failed: platform IS NULL},
        {rule_name: 'timestamp_unreadable', failed: raw."timestamp" <> '' AND "timestamp" IS NULL},
        {rule_name: 'timestamp_future', failed: "timestamp" > landed_at},
        {rule_name: 'platform_unknown',
            failed: platform NOT IN ('web', 'ios', 'android', 'tv', 'tablet', 'console')},
        {rule_name: 'course_id_invalid', failed: course_id IS NULL OR course_id < 1},
        {rule_name: 'chapter_id_invalid', failed: chapter_id IS NULL OR chapter_id < 1}
    ], recursive := true)
    FROM view_rows
)
SELECT landed_date, rule_name, count(*) AS rows_checked, count(*) FILTER (failed) AS rows_failed,
    rows_failed / rows_checked AS failed_share
FROM verdicts
GROUP BY 1, 2
