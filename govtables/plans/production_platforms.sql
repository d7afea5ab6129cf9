-- Platform links resolved through implementation system and system.
SELECT p.id, p.dsr_id, p.fact_sys_id, i.parent_id AS sys_id,
  CASE WHEN lower(rtrim(i.flag, ' ')) = 'n' THEN i.name ELSE s.name END AS production_platform
FROM review_platforms p
LEFT JOIN ref_records i ON i.record_type = 'IMPL_SYSTEM' AND i.record_id = p.fact_sys_id
LEFT JOIN ref_records s ON s.record_type = 'SYSTEM' AND s.record_id = i.parent_id
