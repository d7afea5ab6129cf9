-- Raw spellings of each code under its case- and trailing-space-insensitive form.
SELECT 'reviews.is_active' AS source, lower(rtrim(is_active, ' ')) AS canonical, is_active AS raw_value, count(*) AS rows FROM reviews GROUP BY is_active
UNION ALL
SELECT 'reviews.source_type' AS source, lower(rtrim(source_type, ' ')) AS canonical, source_type AS raw_value, count(*) AS rows FROM reviews GROUP BY source_type
UNION ALL
SELECT 'review_links.is_active' AS source, lower(rtrim(is_active, ' ')) AS canonical, is_active AS raw_value, count(*) AS rows FROM review_links GROUP BY is_active
UNION ALL
SELECT 'review_links.entity_type' AS source, lower(rtrim(entity_type, ' ')) AS canonical, entity_type AS raw_value, count(*) AS rows FROM review_links GROUP BY entity_type
UNION ALL
SELECT 'submissions.submission_status' AS source, lower(rtrim(submission_status, ' ')) AS canonical, submission_status AS raw_value, count(*) AS rows FROM submissions GROUP BY submission_status
UNION ALL
SELECT 'tasks.generic_type' AS source, lower(rtrim(generic_type, ' ')) AS canonical, generic_type AS raw_value, count(*) AS rows FROM tasks GROUP BY generic_type
UNION ALL
SELECT 'task_assignments.status' AS source, lower(rtrim(status, ' ')) AS canonical, status AS raw_value, count(*) AS rows FROM task_assignments GROUP BY status
