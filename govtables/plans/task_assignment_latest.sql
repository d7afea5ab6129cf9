-- One current row per task assignment.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY task_user_id ORDER BY assigned_date_time DESC NULLS LAST,
      coalesce(lower(rtrim(status, ' ')) = 'completed', false) DESC,
      task_user_id DESC NULLS LAST, task_id DESC NULLS LAST, user_id DESC NULLS LAST, status DESC NULLS LAST, role_type_code DESC NULLS LAST, task_user_status DESC NULLS LAST, assigned_date_time DESC NULLS LAST) AS rn
    FROM task_assignments) WHERE rn = 1
)
SELECT task_user_id, task_id, user_id, status, assigned_date_time FROM latest
