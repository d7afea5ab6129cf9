-- Per assignee: open, total and distinct open tasks on latest assignment records.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY task_user_id ORDER BY assigned_date_time DESC NULLS LAST,
      coalesce(lower(rtrim(status, ' ')) = 'completed', false) DESC,
      task_user_id DESC NULLS LAST, task_id DESC NULLS LAST, user_id DESC NULLS LAST, status DESC NULLS LAST, role_type_code DESC NULLS LAST, task_user_status DESC NULLS LAST, assigned_date_time DESC NULLS LAST) AS rn
    FROM task_assignments) WHERE rn = 1
),
k AS (
  SELECT *, coalesce(lower(rtrim(status, ' ')) NOT IN ('completed', 'cancelled'), true) AS is_open
  FROM latest WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) FILTER (WHERE is_open) AS open, count(*) AS total,
  count(DISTINCT task_id) FILTER (WHERE is_open) AS tasks
FROM k GROUP BY user_id
