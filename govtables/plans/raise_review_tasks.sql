-- One new task for each task type that a review's status calls for and nobody has open.
WITH current AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dsr_id ORDER BY updated_date_time DESC NULLS LAST,
    dsr_status_id DESC NULLS LAST, audit_created_date_time DESC NULLS LAST, model_id DESC NULLS LAST) AS rn FROM reviews) WHERE rn = 1),
  m(status, task_type, days, recipient) AS (VALUES (1, 103, 5, 'MD, BA'), (4, 104, NULL, 'MD, BA'), (5, 105, 5, 'DSR Reviewer'),
    (6, 106, 5, 'MVL'), (7, 107, NULL, 'MD, BA')),
  called AS (SELECT * FROM current JOIN m ON dsr_status_id = status WHERE lower(rtrim(is_active, ' ')) IN ('1', 'y')),
  opened AS (SELECT generic_id AS dsr_id, task_type_id AS task_type FROM tasks
    WHERE end_date IS NULL AND lower(rtrim(generic_type, ' ')) = 'dsr' AND generic_id IS NOT NULL)
SELECT (SELECT coalesce(max(task_id), 0) FROM tasks) + row_number() OVER (ORDER BY dsr_id) AS task_id, task_type AS task_type_id,
  'DSR' AS generic_type, dsr_id AS generic_id, model_id AS tool_id, TIMESTAMP '2027-01-01' AS start_date,
  TIMESTAMP '2027-01-01' + to_days(days) AS due_date, NULL::TIMESTAMP AS end_date, recipient AS task_recipient
FROM called ANTI JOIN opened USING (dsr_id, task_type)
