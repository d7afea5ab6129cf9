-- Submissions with the acknowledgement flag column.
SELECT submission_id, model_id, submission_status, created_date_time, dsr_acknowledged FROM submissions
