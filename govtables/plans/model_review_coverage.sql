-- Per covered model: name, reviews, platform links of those reviews, systems reached.
WITH pairs AS (
  SELECT model_id, dsr_id FROM reviews
  UNION
  SELECT ims_model_number_child, dsr_id FROM review_children
),
covered AS (SELECT * FROM pairs WHERE model_id IS NOT NULL)
SELECT c.model_id,
  (SELECT min(m.name) FROM ref_records m WHERE m.record_type = 'MODEL' AND m.record_id = c.model_id) AS name,
  count(*) AS reviews,
  (SELECT count(*) FROM review_platforms p JOIN covered c2 ON c2.dsr_id = p.dsr_id WHERE c2.model_id = c.model_id) AS platform_links,
  (SELECT count(DISTINCT s.record_id)
   FROM covered c3
   JOIN review_platforms p ON p.dsr_id = c3.dsr_id
   JOIN ref_records i ON i.record_type = 'IMPL_SYSTEM' AND i.record_id = p.fact_sys_id
   JOIN ref_records s ON s.record_type = 'SYSTEM' AND s.record_id = i.parent_id
   WHERE c3.model_id = c.model_id) AS systems
FROM covered c
GROUP BY c.model_id
