-- Rows of review_platforms that satisfy the declared NOT NULL and length rules, times rounded to seconds.
SELECT id,
  dsr_id,
  ait,
  platform,
  is_active,
  make_timestamp(CAST(floor((epoch_us(association_date) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS association_date
FROM review_platforms
WHERE id IS NOT NULL
  AND dsr_id IS NOT NULL
  AND ait IS NOT NULL
  AND is_active IS NOT NULL
  AND coalesce(length(ait) <= 1, true)
  AND coalesce(length(platform) <= 100, true)
  AND coalesce(length(is_active) <= 1, true)
