-- Current review table: latest version per review.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dsr_id ORDER BY updated_date_time DESC NULLS LAST,
    dsr_status_id DESC NULLS LAST, audit_created_date_time DESC NULLS LAST,
    dsr_id DESC NULLS LAST, model_id DESC NULLS LAST, dsr_title DESC NULLS LAST, deployment_prior_to_approval DESC NULLS LAST, rationale DESC NULLS LAST, mrm_acceptance_of_rationale DESC NULLS LAST, impl_testing_due_date DESC NULLS LAST, target_deployment_date DESC NULLS LAST, actual_deployment_date DESC NULLS LAST, release_identifier DESC NULLS LAST, dsr_reviewer_id DESC NULLS LAST, source_type DESC NULLS LAST, source_id DESC NULLS LAST, dsr_status DESC NULLS LAST, audit_created_date_time DESC NULLS LAST, audit_created_by DESC NULLS LAST, updated_date_time DESC NULLS LAST, updated_by DESC NULLS LAST, dsr_closure_date DESC NULLS LAST, is_active DESC NULLS LAST, dsr_submitter_id DESC NULLS LAST, dsr_status_id DESC NULLS LAST, dsr_approve_comments DESC NULLS LAST, dsr_reject_comments DESC NULLS LAST, acknowledgement_approve_comments DESC NULLS LAST, dsr_submission_date DESC NULLS LAST, dsr_acknowledge_by DESC NULLS LAST, dsr_reviewer_approval_date DESC NULLS LAST) AS rn
  FROM reviews) WHERE rn = 1
