-- Pasteable list items of the claims missing a registration.
SELECT ',''' || form_id || '''' AS item FROM claim_authorization WHERE claim_source_id = 14 AND y_reg_num IS NULL
