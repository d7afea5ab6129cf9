-- Handovers of task assignments between users.
WITH a AS (SELECT task_user_id, task_id, user_id, assigned_date_time FROM task_assignments
    UNION ALL SELECT task_user_id, task_id, user_id, assigned_date_time FROM assignment_changes),
  o AS (SELECT *, lag(user_id) OVER w AS user_before, row_number() OVER w AS k FROM a
    WINDOW w AS (PARTITION BY task_user_id ORDER BY assigned_date_time NULLS FIRST, user_id NULLS FIRST, task_id NULLS FIRST))
SELECT task_user_id, row_number() OVER (PARTITION BY task_user_id ORDER BY k) AS change_no, task_id,
  assigned_date_time AS changed_at, user_before, user_id AS user_after
FROM o WHERE k > 1 AND user_id IS DISTINCT FROM user_before
