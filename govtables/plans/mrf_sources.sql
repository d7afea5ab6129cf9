-- RAI and RM tasks: source of the finding record they point to.
WITH t AS (
  SELECT task_id, generic_type, generic_id,
    CASE lower(rtrim(generic_type, ' ')) WHEN 'rai' THEN 'RAI' ELSE 'RM' END AS rtype
  FROM tasks WHERE lower(rtrim(generic_type, ' ')) IN ('rai', 'rm')
)
SELECT t.task_id, t.generic_type, t.generic_id, r.source_id AS mrf_source_id, r.source_type AS mrf_source_type
FROM t LEFT JOIN ref_records r ON r.record_type = t.rtype AND r.record_id = t.generic_id
