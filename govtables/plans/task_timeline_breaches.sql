-- Per seeded task type: completed tasks, those over the type's timeline, those past due.
WITH tt AS (
  SELECT * FROM (VALUES (103, 'Complete DSR', 5), (104, 'Submit Implementation Evidence', 0),
    (105, 'Review Implementation Evidence', 5), (106, 'Acknowledge Implementation Evidence', 5),
    (107, 'Returned - Submit Implementation Evidence', 0)) AS x(task_type_id, task_type_name, timeline_days)
)
SELECT t.task_type_id, tt.task_type_name, CAST(tt.timeline_days AS INTEGER) AS timeline_days,
  count(*) AS completed,
  count(*) FILTER (WHERE floor((epoch_us(t.end_date) - epoch_us(t.start_date)) / 86400000000.0) > tt.timeline_days) AS over_timeline,
  count(*) FILTER (WHERE t.end_date > t.due_date) AS late
FROM tasks t JOIN tt ON tt.task_type_id = t.task_type_id
WHERE t.end_date IS NOT NULL
GROUP BY ALL
