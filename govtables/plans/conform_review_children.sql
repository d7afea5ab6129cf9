-- Rows of review_children that satisfy the declared NOT NULL and length rules, times rounded to seconds.
SELECT dsr_ims_association_id,
  dsr_id,
  ims_model_number_parent,
  ims_model_number_child,
  is_active,
  make_timestamp(CAST(floor((epoch_us(association_date) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS association_date
FROM review_children
WHERE dsr_ims_association_id IS NOT NULL
  AND dsr_id IS NOT NULL
  AND is_active IS NOT NULL
  AND coalesce(length(is_active) <= 1, true)
