WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS size
    FROM (SELECT DISTINCT user_id, course_id FROM views)
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL
), pairs AS (
    SELECT a.course_id, b.course_id AS other_course_id, count(*) AS shared_users,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.course_id <> b.course_id
    GROUP BY a.course_id, b.course_id, a.size, b.size
)
SELECT course_id,
    (row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, other_course_id))::INT
        AS pair_rank,
    other_course_id, shared_users, similarity
FROM pairs
QUALIFY pair_rank <= 10
