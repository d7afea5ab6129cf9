-- Per assigned user: distinct names sorted by code point, joined by ' | '.
WITH names AS (
  SELECT user_id, string_agg(DISTINCT nm, ' | ' ORDER BY nm) AS assigned_user
  FROM (SELECT user_id, coalesce(display_name, last_name || ' ' || first_name) AS nm FROM people)
  WHERE nm IS NOT NULL GROUP BY user_id
)
SELECT u.user_id, n.assigned_user
FROM (SELECT DISTINCT user_id FROM task_assignments WHERE user_id IS NOT NULL) u
LEFT JOIN names n ON n.user_id = u.user_id
