-- Open tasks without an active holder, and who holds them.
WITH rows AS (SELECT * FROM task_assignments UNION ALL SELECT * FROM assignment_changes),
  last AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY task_user_id ORDER BY assigned_date_time DESC NULLS LAST) AS r FROM rows) WHERE r = 1),
  finished AS (SELECT DISTINCT task_user_id FROM last WHERE lower(rtrim(status, ' ')) IN ('completed', 'cancelled')),
  held AS (SELECT DISTINCT task_id, user_id FROM last ANTI JOIN finished USING (task_user_id) WHERE user_id IS NOT NULL),
  active AS (SELECT DISTINCT user_id FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY updated_date_time DESC NULLS LAST) AS r FROM people)
    WHERE r = 1 AND lower(rtrim(is_active, ' ')) IN ('1', 'y'))
SELECT t.task_id, t.task_type_id, t.due_date,
  coalesce((SELECT list(user_id ORDER BY user_id) FROM held h WHERE h.task_id = t.task_id), []) AS holders
FROM tasks t
WHERE t.end_date IS NULL AND t.task_id NOT IN (SELECT task_id FROM held SEMI JOIN active USING (user_id) WHERE task_id IS NOT NULL)
