-- Rows appended by one load: payload of applied batches with identity keys.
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
),
num AS (
  SELECT target, version, path, sequence,
    row_number() OVER (PARTITION BY target ORDER BY CAST(sequence AS BIGINT), file_name) AS apply_order
  FROM sel
  WHERE regexp_full_match(sequence, '[0-9]+') AND TRY_CAST(sequence AS BIGINT) > TRY_CAST(mark AS BIGINT)
),
outc AS (
  SELECT p.*, CASE WHEN contains(lower(a.attempt_output), 'msg') THEN 'ERROR:' || replace(a.attempt_output, chr(39), '')
                   ELSE 'SUCCESS' END AS outcome
  FROM num p JOIN arrival a ON a.path = p.path
),
outcomes AS (
  SELECT *, outcome LIKE 'ERROR:%' AS failed,
    arg_max(outcome, apply_order) OVER (PARTITION BY target) AS last_message
  FROM outc
),
applied AS (
  SELECT o.* FROM outcomes o
  WHERE o.apply_order < coalesce((SELECT min(x.apply_order) FROM outcomes x WHERE x.target = o.target AND x.failed), 1e18)
),
elems AS (
  SELECT ap.target, ap.path, ap.apply_order, g.pos, a.payload[g.pos] AS row
  FROM applied ap JOIN arrival a ON a.path = ap.path,
  LATERAL (SELECT unnest(generate_series(1, len(a.payload))) AS pos) g
),
loaded AS (
  SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY apply_order, pos) AS INTEGER) AS user_id,
    row.first_name AS first_name, row.last_name AS last_name, row.email_id AS email_id, path
  FROM elems
)
SELECT * FROM loaded
