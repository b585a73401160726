-- Certificate record per version of each requested certificate; versions stored as different rows left out.
WITH versions AS (
    SELECT DISTINCT rtrim(cert_nbr) AS cert_nbr, seq_nbr, prod_cd, app_type, curr_cd, grp_id, grp_name, agent_id,
           effect_dt, expire_dt, sold_dt, create_dt, rtrim(mst_cert_nbr) AS mst_cert_nbr, orig_dt, network_effect_dt,
           deduct, pay_freq_cd, urx_group_id, prod_type, product_family_code, customer_number
    FROM policy_version
    WHERE upper(rtrim(cert_nbr)) IN (SELECT upper(rtrim(cert_nbr)) FROM id_card_request WHERE cert_nbr IS NOT NULL)
),
certs AS (
    SELECT cert_nbr AS certificate_number, seq_nbr AS sequence_number, effect_dt AS effective_date,
           expire_dt AS expire_date, network_effect_dt AS plan_effective_date, prod_cd AS product_code,
           app_type AS product_app_type, curr_cd AS currency_code, coalesce(sold_dt, create_dt) AS sold_date,
           deduct AS deductible, agent_id, prod_type AS certificate_type, pay_freq_cd AS invoice_frequency
    FROM versions
    WHERE (cert_nbr, seq_nbr) NOT IN (
        SELECT (cert_nbr, seq_nbr) FROM versions GROUP BY cert_nbr, seq_nbr HAVING count(*) > 1)
)
SELECT * FROM certs
