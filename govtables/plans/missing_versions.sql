-- Current requests whose version has no folder for the target.
WITH arrival AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at, target, folder, file_name,
      attempt_output NULLS FIRST) AS rn
    FROM batch_files) WHERE rn = 1
),
cur AS (
  SELECT target, request_id, regexp_replace(version, '\s', '', 'g') AS version
  FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM load_requests)
  WHERE rn = 1
),
st AS (
  SELECT target, min(regexp_replace(version, '\s', '', 'g')) AS sv,
    min(CASE WHEN coalesce(regexp_replace(mark, '\s', '', 'g'), '') = '' THEN '0'
             ELSE regexp_replace(mark, '\s', '', 'g') END) AS sm
  FROM (SELECT DISTINCT * FROM load_marks WHERE kind = 'state') GROUP BY target
),
led AS (
  SELECT target, regexp_replace(version, '\s', '', 'g') AS lv,
    max(CASE WHEN coalesce(regexp_replace(mark, '\s', '', 'g'), '') = '' THEN '0'
             ELSE regexp_replace(mark, '\s', '', 'g') END) AS lm
  FROM load_marks WHERE kind = 'ledger' GROUP BY ALL
),
res AS (
  SELECT c.target, c.version, coalesce(st.sv, '0') AS previous_version,
    CASE WHEN st.sv IS NOT NULL AND c.version = st.sv THEN st.sm WHEN led.lm IS NOT NULL THEN led.lm ELSE '0' END AS mark,
    CASE WHEN st.sv IS NOT NULL AND c.version = st.sv THEN 'state' WHEN led.lm IS NOT NULL THEN 'ledger' ELSE 'none' END AS source
  FROM cur c LEFT JOIN st ON st.target = c.target LEFT JOIN led ON led.target = c.target AND led.lv = c.version
),
sel AS (
  SELECT DISTINCT b.target, r.version, b.path, b.file_name, split_part(b.file_name, '-', 1) AS sequence, r.mark
  FROM arrival b JOIN res r ON r.target = b.target AND b.folder = 'version-' || r.version
)
SELECT c.target, c.request_id, c.version,
  'ERROR: No such folder exist which contains version ' || c.version || ' , please check again..' AS message
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM batch_files b WHERE b.target = c.target AND b.folder = 'version-' || c.version)
