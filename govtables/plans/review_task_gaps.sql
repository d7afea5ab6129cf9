-- Task types called for but not open, or open but not called for.
WITH current AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dsr_id ORDER BY updated_date_time DESC NULLS LAST,
    dsr_status_id DESC NULLS LAST, audit_created_date_time DESC NULLS LAST) AS rn FROM reviews) WHERE rn = 1),
  active AS (SELECT * FROM current WHERE lower(rtrim(is_active, ' ')) IN ('1', 'y')),
  m(status, task_type) AS (VALUES (1, 103), (4, 104), (5, 105), (6, 106), (7, 107)),
  called AS (SELECT dsr_id, task_type FROM active JOIN m ON dsr_status_id = status),
  opened AS (SELECT generic_id AS dsr_id, task_type_id AS task_type, count(*) AS n FROM tasks
    WHERE end_date IS NULL AND task_type_id BETWEEN 103 AND 107 AND lower(rtrim(generic_type, ' ')) = 'dsr'
      AND generic_id IS NOT NULL GROUP BY ALL),
  gaps AS (SELECT *, 'missing' AS gap, 0 AS n FROM called ANTI JOIN opened USING (dsr_id, task_type)
    UNION ALL SELECT dsr_id, task_type, 'stray', n FROM opened ANTI JOIN called USING (dsr_id, task_type))
SELECT g.dsr_id, g.task_type AS task_type_id, g.gap, g.n AS open_tasks, c.dsr_status_id
FROM gaps g LEFT JOIN current c USING (dsr_id)
