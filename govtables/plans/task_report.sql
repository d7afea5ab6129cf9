-- Task report: assignments with a user, their task and seeded task type; the
-- polymorphic tool reference resolved with correlated scalar subqueries
-- (aggregated, since DuckDB evaluates the arms a row does not take as well).
WITH tt AS (
  SELECT * FROM (VALUES
    (103, 'Model', 'DSR', 'Deployment Signoff Review', 'Complete DSR', 'MD, BA', 5, 'When DSR is first created'),
    (104, 'Model', 'DSR', 'Deployment Signoff Review', 'Submit Implementation Evidence', 'MD, BA', 0, 'When DSR form is accepted'),
    (105, 'Model', 'DSR', 'Deployment Signoff Review', 'Review Implementation Evidence', 'DSR Reviewer', 5, 'When deployed and implementation evidence is submitted'),
    (106, 'Model', 'DSR', 'Deployment Signoff Review', 'Acknowledge Implementation Evidence', 'MVL', 5, 'When DSR Reviewer approves the implementation evidence'),
    (107, 'Model', 'DSR', 'Deployment Signoff Review', 'Returned - Submit Implementation Evidence', 'MD, BA', 0, 'If DSR Reviewer or MVL returns the implementation evidence'))
    AS x(tt_id, tool_type, workflow_type, workflow_name, task_type_name, task_recipient, timeline_days, task_type_desc)
),
names AS (
  SELECT user_id, string_agg(DISTINCT nm, ' | ' ORDER BY nm) AS assigned_user
  FROM (SELECT user_id, coalesce(display_name, last_name || ' ' || first_name) AS nm FROM people)
  WHERE nm IS NOT NULL
  GROUP BY user_id
),
base AS (
  SELECT t.start_date, t.end_date, t.due_date, t.generic_id, t.generic_type, t.tool_id, a.status,
    tt.*, a.user_id, a.role_type_code, a.task_user_status, t.task_id, t.task_type_id, a.task_user_id,
    lower(rtrim(t.generic_type, ' ')) AS g
  FROM task_assignments a
  JOIN tasks t ON t.task_id = a.task_id
  JOIN tt ON tt.tt_id = t.task_type_id
  WHERE a.user_id IS NOT NULL
)
SELECT
  b.start_date AS START_DATE, b.end_date AS END_DATE, b.due_date AS DUE_DATE,
  b.generic_id AS GENERIC_ID, b.generic_type AS GENERIC_TYPE, b.tool_id AS TOOL_ID, b.status AS STATUS,
  b.tt_id AS TASK_TYPE_ID1, b.tool_type AS TOOL_TYPE, b.workflow_name AS WORKFLOW_NAME,
  b.workflow_type AS WORKFLOW_TYPE, b.task_type_name AS TASK_TYPE_NAME,
  b.task_recipient AS TASK_RECIPIENT, b.timeline_days AS TIMELINE_DAYS, b.task_type_desc AS TASK_TYPE_DESC,
  b.user_id AS USER_ID,
  (SELECT min(n.assigned_user) FROM names n WHERE n.user_id = b.user_id) AS Assigned_user,
  b.role_type_code AS ROLE_TYPE_CODE, b.task_user_status AS TASK_USER_STATUS,
  b.task_id AS TASK_ID, b.task_type_id AS TASK_TYPE_ID, b.task_user_id AS TASK_USER_ID,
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
  END AS MODEL_ID,
  CASE
    WHEN b.g = 'rai' THEN (SELECT min(r.source_id) FROM ref_records r WHERE r.record_type = 'RAI' AND r.record_id = b.generic_id)
    WHEN b.g = 'rm' THEN (SELECT min(r.source_id) FROM ref_records r WHERE r.record_type = 'RM' AND r.record_id = b.generic_id)
  END AS MRF_SOURCE_ID,
  CASE
    WHEN b.g = 'rai' THEN (SELECT min(r.source_type) FROM ref_records r WHERE r.record_type = 'RAI' AND r.record_id = b.generic_id)
    WHEN b.g = 'rm' THEN (SELECT min(r.source_type) FROM ref_records r WHERE r.record_type = 'RM' AND r.record_id = b.generic_id)
  END AS MRF_SOURCE_TYPE
FROM base b
