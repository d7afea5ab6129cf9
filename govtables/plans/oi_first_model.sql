-- Per submission referenced by OI tasks: least linked model and its name.
WITH tools AS (
  SELECT DISTINCT tool_id FROM tasks
  WHERE lower(rtrim(generic_type, ' ')) = 'oi' AND tool_id IS NOT NULL
),
f AS (
  SELECT t.tool_id,
    (SELECT min(o.model_id) FROM ref_records o WHERE o.record_type = 'OI' AND o.record_id = t.tool_id) AS model_id,
    (SELECT count(o.model_id) FROM ref_records o WHERE o.record_type = 'OI' AND o.record_id = t.tool_id) AS candidates
  FROM tools t
)
SELECT f.tool_id, f.model_id,
  (SELECT min(m.name) FROM ref_records m WHERE m.record_type = 'MODEL' AND m.record_id = f.model_id) AS model_name,
  f.candidates
FROM f
