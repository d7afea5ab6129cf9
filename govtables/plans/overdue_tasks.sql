-- Tasks open past due at 2027-01-01, or finished after their due date.
SELECT task_id, task_type_id, due_date, end_date,
  CASE WHEN end_date IS NULL THEN 'open' ELSE 'late' END AS state,
  CAST(floor((epoch_us(coalesce(end_date, TIMESTAMP '2027-01-01 00:00:00')) - epoch_us(due_date)) / 86400000000.0) AS BIGINT) AS days_over
FROM tasks
WHERE due_date IS NOT NULL
  AND ((end_date IS NULL AND due_date < TIMESTAMP '2027-01-01 00:00:00') OR end_date > due_date)
