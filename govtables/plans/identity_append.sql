-- Every payload element of every batch row with the next identity integers.
WITH e AS (
  SELECT b.modified_at, b.path, g.pos, b.payload[g.pos] AS row
  FROM batch_files b, LATERAL (SELECT unnest(generate_series(1, len(b.payload))) AS pos) g
)
SELECT CAST(row_number() OVER (ORDER BY modified_at, path, pos) AS INTEGER) AS user_id,
  row.first_name AS first_name, row.last_name AS last_name, row.email_id AS email_id, path
FROM e
