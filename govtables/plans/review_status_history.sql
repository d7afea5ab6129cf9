-- Status changes between consecutive versions of each review.
WITH v AS (
  SELECT dsr_id, updated_date_time, dsr_status_id,
    row_number() OVER (PARTITION BY dsr_id ORDER BY updated_date_time NULLS FIRST, dsr_status_id NULLS FIRST,
      audit_created_date_time NULLS FIRST, dsr_title NULLS FIRST) AS k
  FROM reviews
)
SELECT c.dsr_id, c.k AS version_no, p.dsr_status_id AS from_status_id, c.dsr_status_id AS to_status_id,
  c.updated_date_time AS changed_at,
  (epoch_us(c.updated_date_time) - epoch_us(p.updated_date_time)) / 86400000000.0 AS days_in_previous
FROM v c JOIN v p ON p.dsr_id = c.dsr_id AND p.k = c.k - 1
WHERE c.dsr_status_id IS DISTINCT FROM p.dsr_status_id
