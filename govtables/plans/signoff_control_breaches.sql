-- Controls broken by active current reviews.
WITH current AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dsr_id ORDER BY updated_date_time DESC NULLS LAST,
    dsr_status_id DESC NULLS LAST, audit_created_date_time DESC NULLS LAST) AS rn FROM reviews) WHERE rn = 1),
  active AS (SELECT * FROM current WHERE lower(rtrim(is_active, ' ')) IN ('1', 'y')),
  f AS (SELECT *, coalesce(lower(rtrim(deployment_prior_to_approval, ' ')) = 'y', false) AS early,
    coalesce(lower(rtrim(mrm_acceptance_of_rationale, ' ')) = 'y', false) AS accepted FROM active)
SELECT dsr_id, 'same_person' AS control, model_id, dsr_reviewer_id FROM f
WHERE dsr_submitter_id = dsr_reviewer_id OR dsr_submitter_id = dsr_acknowledge_by OR dsr_reviewer_id = dsr_acknowledge_by
UNION ALL SELECT dsr_id, 'undeclared_early', model_id, dsr_reviewer_id FROM f
WHERE NOT early AND actual_deployment_date < coalesce(dsr_reviewer_approval_date, TIMESTAMP '9999-01-01')
UNION ALL SELECT dsr_id, 'no_rationale', model_id, dsr_reviewer_id FROM f WHERE early AND trim(coalesce(rationale, ''), ' ') = ''
UNION ALL SELECT dsr_id, 'rationale_not_accepted', model_id, dsr_reviewer_id FROM f WHERE early AND NOT accepted
