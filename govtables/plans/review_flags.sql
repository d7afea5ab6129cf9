-- Per review version: seeded status name and derived flags.
WITH status AS (
  SELECT * FROM (VALUES
    (1, 'Draft'), (2, 'Cancelled'), (3, 'Model Retired'), (4, 'Ready for Deployment'),
    (5, 'Deployed - Pending FLU Review'), (6, 'Deployed - Pending MRM Review'),
    (7, 'Ready for Deployment - Returned'), (8, 'Complete')) AS s(sid, name)
)
SELECT r.dsr_id, r.updated_date_time, r.dsr_status_id, s.name AS status,
  CASE WHEN r.dsr_status_id IN (6, 8) THEN 'Y' ELSE 'N' END AS approval,
  CASE WHEN r.dsr_status_id = 8 THEN 'Y' ELSE 'N' END AS acknowledged,
  CASE WHEN lower(rtrim(r.is_active, ' ')) IN ('1', 'y') THEN 'Y' ELSE 'N' END AS active
FROM reviews r LEFT JOIN status s ON s.sid = r.dsr_status_id
