-- Every broken NOT NULL or length rule of the review table.
SELECT dsr_id, updated_date_time, 'not_null:dsr_id' AS rule, CAST(NULL AS BIGINT) AS length FROM reviews WHERE dsr_id IS NULL
UNION ALL
SELECT dsr_id, updated_date_time, 'not_null:model_id' AS rule, CAST(NULL AS BIGINT) AS length FROM reviews WHERE model_id IS NULL
UNION ALL
SELECT dsr_id, updated_date_time, 'not_null:dsr_title' AS rule, CAST(NULL AS BIGINT) AS length FROM reviews WHERE dsr_title IS NULL
UNION ALL
SELECT dsr_id, updated_date_time, 'not_null:is_active' AS rule, CAST(NULL AS BIGINT) AS length FROM reviews WHERE is_active IS NULL
UNION ALL
SELECT dsr_id, updated_date_time, 'length:dsr_title', length(dsr_title) FROM reviews WHERE length(dsr_title) > 500
UNION ALL
SELECT dsr_id, updated_date_time, 'length:rationale', length(rationale) FROM reviews WHERE length(rationale) > 1000
UNION ALL
SELECT dsr_id, updated_date_time, 'length:dsr_approve_comments', length(dsr_approve_comments) FROM reviews WHERE length(dsr_approve_comments) > 1000
UNION ALL
SELECT dsr_id, updated_date_time, 'length:dsr_reject_comments', length(dsr_reject_comments) FROM reviews WHERE length(dsr_reject_comments) > 1000
UNION ALL
SELECT dsr_id, updated_date_time, 'length:acknowledgement_approve_comments', length(acknowledgement_approve_comments) FROM reviews WHERE length(acknowledgement_approve_comments) > 1000
UNION ALL
SELECT dsr_id, updated_date_time, 'length:release_identifier', length(release_identifier) FROM reviews WHERE length(release_identifier) > 50
UNION ALL
SELECT dsr_id, updated_date_time, 'length:source_type', length(source_type) FROM reviews WHERE length(source_type) > 50
UNION ALL
SELECT dsr_id, updated_date_time, 'length:dsr_status', length(dsr_status) FROM reviews WHERE length(dsr_status) > 50
UNION ALL
SELECT dsr_id, updated_date_time, 'length:deployment_prior_to_approval', length(deployment_prior_to_approval) FROM reviews WHERE length(deployment_prior_to_approval) > 1
UNION ALL
SELECT dsr_id, updated_date_time, 'length:mrm_acceptance_of_rationale', length(mrm_acceptance_of_rationale) FROM reviews WHERE length(mrm_acceptance_of_rationale) > 1
UNION ALL
SELECT dsr_id, updated_date_time, 'length:is_active', length(is_active) FROM reviews WHERE length(is_active) > 1
