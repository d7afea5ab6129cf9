-- Per target and folder: files, distinct paths, payload rows, last change.
SELECT target, folder, count(*) AS files, count(DISTINCT path) AS distinct_paths,
  CAST(sum(len(payload)) AS BIGINT) AS payload_rows, max(modified_at) AS last_modified
FROM batch_files GROUP BY target, folder
