-- Open reviews and tasks per model.
WITH current AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dsr_id ORDER BY updated_date_time DESC NULLS LAST,
    dsr_status_id DESC NULLS LAST, audit_created_date_time DESC NULLS LAST) AS rn FROM reviews) WHERE rn = 1),
  active AS (SELECT * FROM current WHERE lower(rtrim(is_active, ' ')) IN ('1', 'y')),
  r AS (SELECT dsr_id, model_id FROM active UNION SELECT dsr_id, ims_model_number_child FROM review_children
    WHERE ims_model_number_child IS NOT NULL),
  resolved AS (WITH b AS (SELECT *, lower(rtrim(generic_type, ' ')) AS g FROM tasks)
SELECT b.task_id, b.generic_type, b.generic_id, b.tool_id,
  CASE
    WHEN b.g IN ('cus', 'cus submission', 'cus cr') THEN
      (SELECT min(r.name) FROM ref_records r WHERE r.record_type = 'CUS' AND r.record_id = b.tool_id)
    WHEN b.g = 'cus rai' THEN
      (SELECT min(c.name) FROM ref_records c WHERE c.record_type = 'CUS' AND c.record_id =
        (SELECT min(x.parent_id) FROM ref_records x WHERE x.record_type = 'CUS_RAI' AND x.record_id = b.generic_id))
    WHEN b.g = 'attestation' THEN
      (SELECT min(r.name) FROM ref_records r WHERE r.record_type = 'ATTESTATION_CYCLE' AND r.record_id = b.tool_id)
    WHEN b.g = 'est midc' THEN
      (SELECT min(r.name) FROM ref_records r WHERE r.record_type = 'MIDC_CYCLE' AND r.record_id = b.tool_id)
    WHEN b.g = 'oi' THEN
      (SELECT min(m.name) FROM ref_records m WHERE m.record_type = 'MODEL' AND m.record_id =
        (SELECT min(o.model_id) FROM ref_records o WHERE o.record_type = 'OI' AND o.record_id = b.tool_id
          AND o.model_id IN (SELECT record_id FROM ref_records WHERE record_type = 'MODEL')))
    WHEN b.g = 'dsr' THEN
      (SELECT min(r.name) FROM ref_records r WHERE r.record_type = 'MODEL' AND r.record_id = b.tool_id)
    WHEN b.tool_id IS NULL THEN 'N/A'
    ELSE (SELECT min(r.name) FROM ref_records r WHERE r.record_type = 'MODEL' AND r.record_id = b.tool_id)
  END AS tool_name,
  CASE
    WHEN b.g IN ('cus', 'cus submission') THEN
      (SELECT min(r.model_id) FROM ref_records r WHERE r.record_type = 'CUS' AND r.record_id = b.tool_id)
    WHEN b.g = 'cus rai' THEN
      (SELECT min(c.model_id) FROM ref_records c WHERE c.record_type = 'CUS' AND c.record_id =
        (SELECT min(x.parent_id) FROM ref_records x WHERE x.record_type = 'CUS_RAI' AND x.record_id = b.generic_id))
    WHEN b.g = 'oi' THEN
      (SELECT min(o.model_id) FROM ref_records o WHERE o.record_type = 'OI' AND o.record_id = b.tool_id
          AND o.model_id IN (SELECT record_id FROM ref_records WHERE record_type = 'MODEL'))
    WHEN b.g IN ('cus cr', 'attestation', 'est midc', 'dsr') OR b.tool_id IS NOT NULL THEN
      (SELECT min(r.record_id) FROM ref_records r WHERE r.record_type = 'MODEL' AND r.record_id = b.tool_id)
  END AS model_id
FROM b),
  items AS (
    SELECT r.model_id, 1 AS review, 0 AS task, NULL::TIMESTAMP AS due FROM r JOIN active USING (dsr_id) WHERE dsr_closure_date IS NULL
    UNION ALL SELECT x.model_id, 0, 1, t.due_date FROM resolved x JOIN tasks t USING (task_id) WHERE t.end_date IS NULL),
  m AS (SELECT model_id, sum(review) AS open_reviews, sum(task) AS open_tasks,
    count(*) FILTER (WHERE due < TIMESTAMP '2027-01-01') AS overdue_tasks, min(due) AS earliest_due
    FROM items WHERE model_id IS NOT NULL GROUP BY model_id)
SELECT m.model_id, (SELECT min(name) FROM ref_records r WHERE r.record_type = 'MODEL' AND r.record_id = m.model_id) AS model_name,
  m.open_reviews::BIGINT AS open_reviews, m.open_tasks::BIGINT AS open_tasks, m.overdue_tasks, m.earliest_due FROM m
