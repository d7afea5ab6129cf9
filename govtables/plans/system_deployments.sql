-- Per system reached from platform links: reviews, their models and link rows.
WITH reached AS (
  SELECT p.dsr_id, s.record_id AS sys_id, s.name
  FROM review_platforms p
  JOIN ref_records i ON i.record_type = 'IMPL_SYSTEM' AND i.record_id = p.fact_sys_id
  JOIN ref_records s ON s.record_type = 'SYSTEM' AND s.record_id = i.parent_id
)
SELECT r.sys_id, min(r.name) AS system_name, count(DISTINCT r.dsr_id) AS reviews,
  (SELECT count(DISTINCT v.model_id) FROM reviews v
   WHERE v.dsr_id IN (SELECT x.dsr_id FROM reached x WHERE x.sys_id = r.sys_id)) AS models,
  count(*) AS links
FROM reached r
GROUP BY r.sys_id
