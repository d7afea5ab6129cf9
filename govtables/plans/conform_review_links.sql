-- Rows of review_links that satisfy the declared NOT NULL and length rules, times rounded to seconds.
SELECT id,
  dsr_id,
  entity_type,
  entity_in_progress,
  is_active,
  make_timestamp(CAST(floor((epoch_us(association_date) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS association_date
FROM review_links
WHERE id IS NOT NULL
  AND dsr_id IS NOT NULL
  AND is_active IS NOT NULL
  AND coalesce(length(entity_type) <= 50, true)
  AND coalesce(length(entity_in_progress) <= 1, true)
  AND coalesce(length(is_active) <= 1, true)
