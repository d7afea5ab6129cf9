-- Distinct (model, review) pairs from each review's own model and its child models.
SELECT model_id, dsr_id FROM reviews
UNION
SELECT ims_model_number_child, dsr_id FROM review_children
