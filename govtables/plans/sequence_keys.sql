-- Review links keyed from a sequence starting at 1, step 1.
SELECT CAST(row_number() OVER (ORDER BY dsr_id, id, association_date NULLS FIRST) AS DECIMAL(24,0)) AS new_id, id, dsr_id
FROM review_links
