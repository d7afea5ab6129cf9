-- Per raw table: rows, distinct rows, distinct first-column values, repeated ones.
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS distinct_rows,
  (SELECT count(DISTINCT dsr_id) FROM reviews) AS first_col_values,
  (SELECT count(*) FROM (SELECT dsr_id FROM reviews WHERE dsr_id IS NOT NULL GROUP BY dsr_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'review_links' AS table_name, (SELECT count(*) FROM review_links) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM review_links)) AS distinct_rows,
  (SELECT count(DISTINCT id) FROM review_links) AS first_col_values,
  (SELECT count(*) FROM (SELECT id FROM review_links WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'review_platforms' AS table_name, (SELECT count(*) FROM review_platforms) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM review_platforms)) AS distinct_rows,
  (SELECT count(DISTINCT id) FROM review_platforms) AS first_col_values,
  (SELECT count(*) FROM (SELECT id FROM review_platforms WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'review_children' AS table_name, (SELECT count(*) FROM review_children) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM review_children)) AS distinct_rows,
  (SELECT count(DISTINCT dsr_ims_association_id) FROM review_children) AS first_col_values,
  (SELECT count(*) FROM (SELECT dsr_ims_association_id FROM review_children WHERE dsr_ims_association_id IS NOT NULL GROUP BY dsr_ims_association_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'submissions' AS table_name, (SELECT count(*) FROM submissions) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM submissions)) AS distinct_rows,
  (SELECT count(DISTINCT submission_id) FROM submissions) AS first_col_values,
  (SELECT count(*) FROM (SELECT submission_id FROM submissions WHERE submission_id IS NOT NULL GROUP BY submission_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'people' AS table_name, (SELECT count(*) FROM people) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM people)) AS distinct_rows,
  (SELECT count(DISTINCT user_id) FROM people) AS first_col_values,
  (SELECT count(*) FROM (SELECT user_id FROM people WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'tasks' AS table_name, (SELECT count(*) FROM tasks) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM tasks)) AS distinct_rows,
  (SELECT count(DISTINCT task_id) FROM tasks) AS first_col_values,
  (SELECT count(*) FROM (SELECT task_id FROM tasks WHERE task_id IS NOT NULL GROUP BY task_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'task_assignments' AS table_name, (SELECT count(*) FROM task_assignments) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM task_assignments)) AS distinct_rows,
  (SELECT count(DISTINCT task_user_id) FROM task_assignments) AS first_col_values,
  (SELECT count(*) FROM (SELECT task_user_id FROM task_assignments WHERE task_user_id IS NOT NULL GROUP BY task_user_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'batch_files' AS table_name, (SELECT count(*) FROM batch_files) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM batch_files)) AS distinct_rows,
  (SELECT count(DISTINCT path) FROM batch_files) AS first_col_values,
  (SELECT count(*) FROM (SELECT path FROM batch_files WHERE path IS NOT NULL GROUP BY path HAVING count(*) > 1)) AS repeated_keys
