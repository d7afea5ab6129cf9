-- Each month compared with every item of its kind.
WITH current AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dsr_id ORDER BY updated_date_time DESC NULLS LAST,
    dsr_status_id DESC NULLS LAST, audit_created_date_time DESC NULLS LAST) AS rn FROM reviews) WHERE rn = 1),
  items AS (
    SELECT 'review' AS kind, audit_created_date_time AS b, greatest(dsr_closure_date, audit_created_date_time) AS e, dsr_closure_date AS raw_end, NULL::TIMESTAMP AS due
    FROM current WHERE lower(rtrim(is_active, ' ')) IN ('1', 'y')
    UNION ALL SELECT 'task', start_date, greatest(end_date, start_date), end_date, due_date FROM tasks),
  known AS (SELECT kind, b, CASE WHEN raw_end IS NOT NULL THEN e END AS e, due FROM items WHERE b IS NOT NULL),
  months AS (SELECT kind, unnest(generate_series(date_trunc('month', min(b)), date_trunc('month', greatest(max(b), coalesce(max(e), max(b)))), INTERVAL 1 MONTH)) AS m
    FROM known GROUP BY kind)
SELECT m.kind, m.m::DATE AS month,
  count(*) FILTER (date_trunc('month', b) = m.m) AS begun,
  count(*) FILTER (date_trunc('month', e) = m.m) AS ended,
  count(*) FILTER (b < m.m + INTERVAL 1 MONTH AND (e IS NULL OR e >= m.m + INTERVAL 1 MONTH)) AS open,
  CASE WHEN m.kind = 'task' THEN count(*) FILTER (b < m.m + INTERVAL 1 MONTH AND (e IS NULL OR e >= m.m + INTERVAL 1 MONTH)
    AND due < m.m + INTERVAL 1 MONTH) END AS overdue
FROM months m JOIN known k USING (kind) GROUP BY m.kind, m.m
