-- CUS RAI tasks: CUS id through the RAI record, then the CUS name and model.
WITH t AS (
  SELECT task_id, generic_id,
    (SELECT min(x.parent_id) FROM ref_records x WHERE x.record_type = 'CUS_RAI' AND x.record_id = tasks.generic_id) AS cus_id
  FROM tasks WHERE lower(rtrim(generic_type, ' ')) = 'cus rai'
)
SELECT t.task_id, t.generic_id, t.cus_id,
  (SELECT min(c.name) FROM ref_records c WHERE c.record_type = 'CUS' AND c.record_id = t.cus_id) AS tool_name,
  (SELECT min(c.model_id) FROM ref_records c WHERE c.record_type = 'CUS' AND c.record_id = t.cus_id) AS model_id
FROM t
