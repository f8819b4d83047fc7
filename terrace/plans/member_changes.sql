WITH arrivals AS (
    SELECT * FROM member_records WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, run_of_three ORDER BY record_id DESC) = 1
)
SELECT run_of_three AS run_number, user_id,
    CASE WHEN row_number() OVER by_run = 1 THEN 'insert' ELSE 'update' END AS change_type,
    lag(plan_name) OVER by_run AS old_plan_name, plan_name AS new_plan_name,
    lag(time_zone) OVER by_run AS old_time_zone, time_zone AS new_time_zone
FROM arrivals
WINDOW by_run AS (PARTITION BY user_id ORDER BY run_of_three)
QUALIFY change_type = 'insert'
    OR old_plan_name IS DISTINCT FROM plan_name OR old_time_zone IS DISTINCT FROM time_zone
