-- Batches loaded as they arrive in modified_at order: a file loads when its
-- sequence beats every earlier one (and the resume mark) and no earlier attempt failed.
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
f AS (
  SELECT a.target, a.path, a.modified_at, a.attempt_output, a.payload, r.mark,
    TRY_CAST(split_part(a.file_name, '-', 1) AS BIGINT) AS seq
  FROM arrival a JOIN res r ON r.target = a.target AND a.folder = 'version-' || r.version
  WHERE regexp_full_match(split_part(a.file_name, '-', 1), '[0-9]+')
),
g AS (
  SELECT *,
    row_number() OVER (PARTITION BY target ORDER BY modified_at, path) AS k,
    coalesce(contains(lower(attempt_output), 'msg'), false) AS failed,
    greatest(coalesce(TRY_CAST(mark AS BIGINT), 0),
             coalesce(max(seq) OVER (PARTITION BY target ORDER BY modified_at, path
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                      coalesce(TRY_CAST(mark AS BIGINT), 0))) AS bar
  FROM f
),
att AS (SELECT *, seq > bar AS attempted FROM g),
ff AS (SELECT target, min(k) FILTER (WHERE attempted AND failed) AS first_fail FROM att GROUP BY target),
ok AS (
  SELECT a.* FROM att a JOIN ff USING (target)
  WHERE a.attempted AND NOT a.failed AND (ff.first_fail IS NULL OR a.k < ff.first_fail)
)
SELECT ok.target, ok.path, ok.seq, ok.payload[g.pos].first_name AS first_name,
  ok.payload[g.pos].last_name AS last_name, ok.payload[g.pos].email_id AS email_id
FROM ok, LATERAL (SELECT unnest(generate_series(1, len(ok.payload))) AS pos) g
