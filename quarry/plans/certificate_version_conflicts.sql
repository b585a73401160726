-- Certificate versions stored as two or more different rows, after trimming.
WITH versions AS (
    SELECT DISTINCT rtrim(cert_nbr) AS cert_nbr, seq_nbr, prod_cd, app_type, curr_cd, grp_id, grp_name, agent_id,
           effect_dt, expire_dt, sold_dt, create_dt, rtrim(mst_cert_nbr) AS mst_cert_nbr, orig_dt, network_effect_dt,
           deduct, pay_freq_cd, urx_group_id, prod_type, product_family_code, customer_number
    FROM policy_version
)
SELECT * FROM versions
WHERE (cert_nbr, seq_nbr) IN (SELECT (cert_nbr, seq_nbr) FROM versions GROUP BY cert_nbr, seq_nbr HAVING count(*) > 1)
