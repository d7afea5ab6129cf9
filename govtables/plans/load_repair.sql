-- Good payload rows of failed batches at or below the ledger's mark, numbered per target.
WITH marks AS (SELECT target, regexp_replace(version, '\s', '', 'g') AS version,
    max(CASE WHEN regexp_full_match(regexp_replace(mark, '\s', '', 'g'), '[0-9]+') THEN regexp_replace(mark, '\s', '', 'g')::BIGINT ELSE 0 END) AS mark
  FROM load_marks WHERE kind = 'ledger' GROUP BY ALL),
  arrivals AS (SELECT *, split_part(file_name, '-', 1) AS seq FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at) AS rn FROM batch_files) WHERE rn = 1),
  lost AS (SELECT a.* FROM arrivals a JOIN marks m ON a.target = m.target AND a.folder = 'version-' || m.version
    WHERE regexp_full_match(seq, '[0-9]+') AND try_cast(seq AS BIGINT) <= mark AND lower(attempt_output) LIKE '%msg%'),
  rows AS (SELECT target, path, modified_at, generate_subscripts(payload, 1) AS pos, unnest(payload) AS r FROM lost)
SELECT target, (row_number() OVER (PARTITION BY target ORDER BY modified_at, path, pos))::INTEGER AS user_id,
  r.first_name, r.last_name, r.email_id, path
FROM rows WHERE length(r.first_name) <= 250 AND length(r.last_name) <= 250 AND length(r.email_id) <= 250
