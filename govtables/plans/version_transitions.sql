-- Version rotation over each target's requests in time order.
SELECT target, request_id, requested_at,
  lag(v, 1, '0') OVER (PARTITION BY target ORDER BY requested_at, request_id) AS previous_version,
  v AS current_version,
  v <> lag(v, 1, '0') OVER (PARTITION BY target ORDER BY requested_at, request_id) AS changed
FROM (SELECT *, regexp_replace(version, '\s', '', 'g') AS v FROM load_requests)
