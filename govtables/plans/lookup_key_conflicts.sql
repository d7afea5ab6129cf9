-- Catalogue keys with several records (OI excluded).
SELECT record_type, record_id, count(*) AS records, count(DISTINCT name) AS names
FROM ref_records WHERE record_type <> 'OI'
GROUP BY record_type, record_id HAVING count(*) > 1
