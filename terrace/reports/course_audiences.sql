SELECT course_id, count(*) AS viewers, count(record_id) AS known_members, avg(age) AS mean_age,
    list_sort(list(salary) FILTER (salary IS NOT NULL))[(count(salary) + 1) // 2] AS median_salary
FROM (SELECT DISTINCT user_id, course_id FROM views)
LEFT JOIN current_members USING (user_id)
WHERE user_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY course_id
