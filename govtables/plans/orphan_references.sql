-- References that point to no row, per referencing column.
SELECT 'reviews.model_id' AS reference, count(model_id) AS checked,
  count(*) FILTER (WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT record_id FROM ref_records WHERE record_type = 'MODEL')) AS missing,
  count(DISTINCT model_id) FILTER (WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT record_id FROM ref_records WHERE record_type = 'MODEL')) AS missing_values
FROM reviews
UNION ALL
SELECT 'review_children.ims_model_number_child' AS reference, count(ims_model_number_child) AS checked,
  count(*) FILTER (WHERE ims_model_number_child IS NOT NULL AND ims_model_number_child NOT IN (SELECT record_id FROM ref_records WHERE record_type = 'MODEL')) AS missing,
  count(DISTINCT ims_model_number_child) FILTER (WHERE ims_model_number_child IS NOT NULL AND ims_model_number_child NOT IN (SELECT record_id FROM ref_records WHERE record_type = 'MODEL')) AS missing_values
FROM review_children
UNION ALL
SELECT 'submissions.model_id' AS reference, count(model_id) AS checked,
  count(*) FILTER (WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT record_id FROM ref_records WHERE record_type = 'MODEL')) AS missing,
  count(DISTINCT model_id) FILTER (WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT record_id FROM ref_records WHERE record_type = 'MODEL')) AS missing_values
FROM submissions
UNION ALL
SELECT 'reviews.dsr_reviewer_id' AS reference, count(dsr_reviewer_id) AS checked,
  count(*) FILTER (WHERE dsr_reviewer_id IS NOT NULL AND dsr_reviewer_id NOT IN (SELECT user_id FROM people)) AS missing,
  count(DISTINCT dsr_reviewer_id) FILTER (WHERE dsr_reviewer_id IS NOT NULL AND dsr_reviewer_id NOT IN (SELECT user_id FROM people)) AS missing_values
FROM reviews
UNION ALL
SELECT 'task_assignments.user_id' AS reference, count(user_id) AS checked,
  count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM people)) AS missing,
  count(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM people)) AS missing_values
FROM task_assignments
UNION ALL
SELECT 'reviews.source_id' AS reference, count(source_id) AS checked,
  count(*) FILTER (WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT submission_id FROM submissions)) AS missing,
  count(DISTINCT source_id) FILTER (WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT submission_id FROM submissions)) AS missing_values
FROM reviews
UNION ALL
SELECT 'review_links.dsr_id' AS reference, count(dsr_id) AS checked,
  count(*) FILTER (WHERE dsr_id IS NOT NULL AND dsr_id NOT IN (SELECT dsr_id FROM reviews)) AS missing,
  count(DISTINCT dsr_id) FILTER (WHERE dsr_id IS NOT NULL AND dsr_id NOT IN (SELECT dsr_id FROM reviews)) AS missing_values
FROM review_links
UNION ALL
SELECT 'review_platforms.dsr_id' AS reference, count(dsr_id) AS checked,
  count(*) FILTER (WHERE dsr_id IS NOT NULL AND dsr_id NOT IN (SELECT dsr_id FROM reviews)) AS missing,
  count(DISTINCT dsr_id) FILTER (WHERE dsr_id IS NOT NULL AND dsr_id NOT IN (SELECT dsr_id FROM reviews)) AS missing_values
FROM review_platforms
UNION ALL
SELECT 'review_children.dsr_id' AS reference, count(dsr_id) AS checked,
  count(*) FILTER (WHERE dsr_id IS NOT NULL AND dsr_id NOT IN (SELECT dsr_id FROM reviews)) AS missing,
  count(DISTINCT dsr_id) FILTER (WHERE dsr_id IS NOT NULL AND dsr_id NOT IN (SELECT dsr_id FROM reviews)) AS missing_values
FROM review_children
UNION ALL
SELECT 'review_platforms.fact_sys_id' AS reference, count(fact_sys_id) AS checked,
  count(*) FILTER (WHERE fact_sys_id IS NOT NULL AND fact_sys_id NOT IN (SELECT record_id FROM ref_records WHERE record_type = 'IMPL_SYSTEM')) AS missing,
  count(DISTINCT fact_sys_id) FILTER (WHERE fact_sys_id IS NOT NULL AND fact_sys_id NOT IN (SELECT record_id FROM ref_records WHERE record_type = 'IMPL_SYSTEM')) AS missing_values
FROM review_platforms
UNION ALL
SELECT 'task_assignments.task_id' AS reference, count(task_id) AS checked,
  count(*) FILTER (WHERE task_id IS NOT NULL AND task_id NOT IN (SELECT task_id FROM tasks)) AS missing,
  count(DISTINCT task_id) FILTER (WHERE task_id IS NOT NULL AND task_id NOT IN (SELECT task_id FROM tasks)) AS missing_values
FROM task_assignments
