-- Implementation system records with the pre-review flag set.
SELECT record_id, parent_id, name, flag, 'Y' AS pre_dsr FROM ref_records WHERE record_type = 'IMPL_SYSTEM'
