-- Bad folder names, and non-numeric file sequences in good folders.
WITH arrival AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at, target, folder, file_name,
      attempt_output NULLS FIRST) AS rn
    FROM batch_files) WHERE rn = 1
),
p AS (
  SELECT DISTINCT path, target, folder, file_name,
    split_part(file_name, '-', 1) AS sequence,
    coalesce(regexp_matches(string_split(folder, '-')[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), false) AS folder_ok
  FROM arrival WHERE folder <> 'version-0'
)
SELECT DISTINCT target, folder, CAST(NULL AS VARCHAR) AS file_name, 'folder' AS issue, folder AS name FROM p WHERE NOT folder_ok
UNION ALL
SELECT target, folder, file_name, 'file', file_name FROM p WHERE folder_ok AND NOT regexp_full_match(sequence, '[0-9]+')
