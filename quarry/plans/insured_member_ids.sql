-- Member id per dependant: last eleven digits of the master's id, else the dependant's own, zero-padded.
SELECT DISTINCT party_id, cert_nbr, seq_nbr, dpd_insrd_id, mst_insrd_id,
       right(concat(repeat('0', 11), coalesce(CAST(mst_insrd_id AS VARCHAR), CAST(dpd_insrd_id AS VARCHAR), '')), 11) AS member_id
FROM policy_dependant_detail
