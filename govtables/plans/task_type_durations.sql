-- Per task type: tasks, completed, mean days start-to-end, late.
SELECT task_type_id, count(*) AS tasks, count(end_date) AS completed,
  avg((epoch_us(end_date) - epoch_us(start_date)) / 86400000000.0)
    FILTER (WHERE end_date IS NOT NULL AND start_date IS NOT NULL) AS mean_days,
  count(*) FILTER (WHERE end_date IS NOT NULL AND due_date IS NOT NULL AND end_date > due_date) AS late
FROM tasks GROUP BY task_type_id
