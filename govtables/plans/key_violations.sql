-- Key values held by more than one row, per keyed table.
SELECT 'reviews' AS table_name, k.dsr_id AS key_value, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews x WHERE x.dsr_id = k.dsr_id)) AS distinct_rows
FROM reviews k WHERE k.dsr_id IS NOT NULL GROUP BY k.dsr_id HAVING count(*) > 1
UNION ALL
SELECT 'review_links' AS table_name, k.id AS key_value, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM review_links x WHERE x.id = k.id)) AS distinct_rows
FROM review_links k WHERE k.id IS NOT NULL GROUP BY k.id HAVING count(*) > 1
UNION ALL
SELECT 'review_platforms' AS table_name, k.id AS key_value, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM review_platforms x WHERE x.id = k.id)) AS distinct_rows
FROM review_platforms k WHERE k.id IS NOT NULL GROUP BY k.id HAVING count(*) > 1
UNION ALL
SELECT 'review_children' AS table_name, k.dsr_ims_association_id AS key_value, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM review_children x WHERE x.dsr_ims_association_id = k.dsr_ims_association_id)) AS distinct_rows
FROM review_children k WHERE k.dsr_ims_association_id IS NOT NULL GROUP BY k.dsr_ims_association_id HAVING count(*) > 1
UNION ALL
SELECT 'submissions' AS table_name, k.submission_id AS key_value, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM submissions x WHERE x.submission_id = k.submission_id)) AS distinct_rows
FROM submissions k WHERE k.submission_id IS NOT NULL GROUP BY k.submission_id HAVING count(*) > 1
UNION ALL
SELECT 'tasks' AS table_name, k.task_id AS key_value, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM tasks x WHERE x.task_id = k.task_id)) AS distinct_rows
FROM tasks k WHERE k.task_id IS NOT NULL GROUP BY k.task_id HAVING count(*) > 1
UNION ALL
SELECT 'task_assignments' AS table_name, k.task_user_id AS key_value, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM task_assignments x WHERE x.task_user_id = k.task_user_id)) AS distinct_rows
FROM task_assignments k WHERE k.task_user_id IS NOT NULL GROUP BY k.task_user_id HAVING count(*) > 1
UNION ALL
SELECT 'people' AS table_name, k.user_id AS key_value, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM people x WHERE x.user_id = k.user_id)) AS distinct_rows
FROM people k WHERE k.user_id IS NOT NULL GROUP BY k.user_id HAVING count(*) > 1
UNION ALL
SELECT 'load_requests' AS table_name, k.request_id AS key_value, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM load_requests x WHERE x.request_id = k.request_id)) AS distinct_rows
FROM load_requests k WHERE k.request_id IS NOT NULL GROUP BY k.request_id HAVING count(*) > 1
