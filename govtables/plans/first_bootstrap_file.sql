-- Per target: least file name in its bootstrap folder and its distinct paths.
SELECT target, min(file_name) AS file_name, count(DISTINCT path) AS files
FROM batch_files WHERE folder = 'version-0' GROUP BY target
