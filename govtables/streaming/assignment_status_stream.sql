-- Daily assignment events and distinct users per normalised status.
SELECT CAST(assigned_date_time AS DATE) AS day, lower(trim(status)) AS status,
  count(*) AS events, count(DISTINCT user_id) AS users
FROM task_assignments
GROUP BY ALL
