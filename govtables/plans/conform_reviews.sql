-- Rows of reviews that satisfy the declared NOT NULL and length rules, times rounded to seconds.
SELECT dsr_id,
  model_id,
  dsr_title,
  is_active,
  rationale,
  release_identifier,
  make_timestamp(CAST(floor((epoch_us(updated_date_time) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS updated_date_time,
  make_timestamp(CAST(floor((epoch_us(audit_created_date_time) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS audit_created_date_time
FROM reviews
WHERE dsr_id IS NOT NULL
  AND model_id IS NOT NULL
  AND dsr_title IS NOT NULL
  AND is_active IS NOT NULL
  AND coalesce(length(dsr_title) <= 500, true)
  AND coalesce(length(rationale) <= 1000, true)
  AND coalesce(length(dsr_approve_comments) <= 1000, true)
  AND coalesce(length(dsr_reject_comments) <= 1000, true)
  AND coalesce(length(acknowledgement_approve_comments) <= 1000, true)
  AND coalesce(length(release_identifier) <= 50, true)
  AND coalesce(length(source_type) <= 50, true)
  AND coalesce(length(dsr_status) <= 50, true)
  AND coalesce(length(deployment_prior_to_approval) <= 1, true)
  AND coalesce(length(mrm_acceptance_of_rationale) <= 1, true)
  AND coalesce(length(is_active) <= 1, true)
