-- Active review-to-entity links; repeats kept.
SELECT id, dsr_id, entity_type, entity_id, model_id, association_date, is_active
FROM review_links
WHERE lower(rtrim(is_active, ' ')) IN ('1', 'y')
