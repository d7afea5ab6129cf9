-- Deployment dates and platforms of each model's active current reviews.
WITH current AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dsr_id ORDER BY updated_date_time DESC NULLS LAST,
    dsr_status_id DESC NULLS LAST, audit_created_date_time DESC NULLS LAST) AS rn FROM reviews) WHERE rn = 1),
  active AS (SELECT * FROM current WHERE lower(rtrim(is_active, ' ')) IN ('1', 'y')),
  m AS (SELECT dsr_id, model_id FROM active UNION SELECT dsr_id, ims_model_number_child FROM review_children
    WHERE ims_model_number_child IS NOT NULL),
  p AS (SELECT l.dsr_id, CASE WHEN lower(rtrim(i.flag, ' ')) = 'n' THEN i.name ELSE s.name END AS platform
    FROM review_platforms l JOIN ref_records i ON i.record_type = 'IMPL_SYSTEM' AND i.record_id = l.fact_sys_id
    LEFT JOIN ref_records s ON s.record_type = 'SYSTEM' AND s.record_id = i.parent_id),
  names AS (SELECT dsr_id, list_sort(list(DISTINCT platform)) AS platforms FROM p WHERE platform IS NOT NULL GROUP BY dsr_id)
SELECT m.model_id, m.dsr_id, (SELECT min(name) FROM ref_records r WHERE r.record_type = 'MODEL' AND r.record_id = m.model_id) AS model_name,
  a.target_deployment_date, a.actual_deployment_date, coalesce(n.platforms, []) AS platforms
FROM m JOIN active a ON a.dsr_id = m.dsr_id LEFT JOIN names n ON n.dsr_id = m.dsr_id
