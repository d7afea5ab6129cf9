-- Row numbers over all review rows by id, update time (NULLs first), title.
SELECT row_number() OVER (ORDER BY dsr_id, updated_date_time NULLS FIRST, dsr_title NULLS FIRST) AS row_no,
  dsr_id, updated_date_time, dsr_title
FROM reviews
