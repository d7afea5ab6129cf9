-- All events of each review in order.
WITH t AS (SELECT * FROM tasks WHERE lower(rtrim(generic_type, ' ')) = 'dsr'),
  a AS (SELECT * FROM task_assignments UNION ALL SELECT * FROM assignment_changes),
  e(dsr_id, happened_at, event, record_id, user_id) AS (
    SELECT dsr_id, audit_created_date_time, 'created', dsr_id, audit_created_by FROM reviews
    UNION SELECT dsr_id, updated_date_time, 'updated', dsr_id, updated_by FROM reviews
    UNION SELECT dsr_id, dsr_submission_date, 'submitted', dsr_id, dsr_submitter_id FROM reviews
    UNION SELECT dsr_id, dsr_reviewer_approval_date, 'approved', dsr_id, dsr_reviewer_id FROM reviews
    UNION SELECT dsr_id, actual_deployment_date, 'deployed', dsr_id, NULL FROM reviews
    UNION SELECT dsr_id, dsr_closure_date, 'closed', dsr_id, NULL FROM reviews
    UNION SELECT dsr_id, association_date, 'entity_linked', id, NULL FROM review_links
    UNION SELECT dsr_id, audit_created_date_time, 'platform_linked', id, audit_created_by FROM review_platforms
    UNION SELECT dsr_id, updated_date_time, 'platform_updated', id, updated_by FROM review_platforms
    UNION SELECT dsr_id, audit_created_date_time, 'model_linked', dsr_ims_association_id, audit_created_by FROM review_children
    UNION SELECT dsr_id, updated_date_time, 'model_updated', dsr_ims_association_id, updated_by FROM review_children
    UNION SELECT generic_id, start_date, 'task_started', task_id, NULL FROM t
    UNION SELECT generic_id, end_date, 'task_ended', task_id, NULL FROM t
    UNION SELECT generic_id, assigned_date_time, 'task_assigned', task_user_id, user_id FROM a JOIN t USING (task_id))
SELECT dsr_id, row_number() OVER (PARTITION BY dsr_id ORDER BY happened_at, event, record_id NULLS FIRST, user_id NULLS FIRST) AS event_no,
  happened_at, event, record_id, user_id
FROM e WHERE dsr_id IS NOT NULL AND happened_at IS NOT NULL
