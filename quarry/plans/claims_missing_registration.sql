-- Form ids of source-14 claims whose registration is NULL.
SELECT form_id FROM claim_authorization WHERE claim_source_id = 14 AND y_reg_num IS NULL
