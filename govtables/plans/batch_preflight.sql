-- Batches with the rules of the users table that their rows break.
WITH f AS (SELECT path, target, modified_at, payload, row_number() OVER () AS id FROM batch_files),
  r AS (SELECT id, unnest(payload) AS x, generate_subscripts(payload, 1) AS pos FROM f),
  c AS (SELECT id, pos, unnest(['first_name', 'last_name', 'email_id']) AS col, unnest([x.first_name, x.last_name, x.email_id]) AS v FROM r),
  b AS (SELECT id, pos, CASE WHEN v IS NULL THEN 'not_null:' ELSE 'length:' END || col AS rule FROM c WHERE v IS NULL OR length(v) > 250),
  g AS (SELECT id, count(DISTINCT pos) AS n, list_sort(list(DISTINCT rule)) AS rules FROM b GROUP BY id)
SELECT path, target, modified_at, len(payload) AS rows, coalesce(n, 0) AS bad_rows, coalesce(rules, []) AS broken_rules,
  n IS NULL AS loadable FROM f LEFT JOIN g USING (id)
