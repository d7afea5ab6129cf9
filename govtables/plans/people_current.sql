-- Current user base: latest record per user and its display name.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_date_time DESC NULLS LAST,
      display_name DESC NULLS LAST, user_id DESC NULLS LAST, full_name DESC NULLS LAST, display_name DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST, email_id DESC NULLS LAST, is_active DESC NULLS LAST, updated_date_time DESC NULLS LAST) AS rn
    FROM people) WHERE rn = 1
)
SELECT user_id, display_name, last_name, first_name, updated_date_time,
  coalesce(trim(display_name, ' '), last_name || ' ' || first_name) AS name
FROM latest
