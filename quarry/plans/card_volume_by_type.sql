-- Cards, requests and sendable cards per certificate type and insured type.
WITH tok AS (
    SELECT request_id, CAST(pos AS INTEGER) AS position, raw, trim(raw) AS t
    FROM (
        SELECT request_id,
               unnest(string_split(party_list, ',')) AS raw,
               generate_subscripts(string_split(party_list, ','), 1) AS pos
        FROM id_card_request WHERE party_list IS NOT NULL
    )
),
checked AS (
    SELECT *, (t = '' OR (regexp_full_match(t, '[+-]?[0-9]+')
                          AND TRY_CAST(t AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AS ok
    FROM tok
),
bad AS (SELECT DISTINCT request_id FROM checked WHERE NOT ok),
listed AS (
    SELECT request_id, position,
           CAST(CASE WHEN t = '' THEN 0 ELSE CAST(CAST(t AS HUGEINT) AS INTEGER) END AS BIGINT) AS party_id
    FROM checked WHERE request_id NOT IN (SELECT request_id FROM bad)
),
parties AS (
    SELECT request_id, party_id FROM listed
    UNION
    SELECT r.request_id, i.party_id
    FROM id_card_request r
    JOIN policy_insured_detail i ON upper(rtrim(i.cert_nbr)) = upper(rtrim(r.cert_nbr))
    WHERE r.party_list IS NULL
),
people AS (
    SELECT p.request_id, p.party_id, upper(rtrim(r.cert_nbr)) AS ck
    FROM parties p JOIN id_card_request r USING (request_id)
    WHERE r.cert_nbr IS NOT NULL
),
branches AS (
    SELECT DISTINCT pe.request_id, CAST(pe.party_id AS BIGINT) AS party_id, rtrim(i.cert_nbr) AS cert_nbr, i.seq_nbr,
           i.ext_id AS external_id_only, i.insrd_id AS insured_id, 'I' AS insured_type, v.grp_name AS group_name,
           CAST(NULL AS BIGINT) AS master_insured_id, m.name, m.dob AS date_of_birth,
           CASE WHEN v.prod_type = 'GLOBAL' THEN coalesce(v.orig_dt, i.computed_effect_dt) ELSE i.computed_effect_dt END AS effective_date,
           i.computed_expire_dt AS expire_date, i.id_card_ind AS id_card_indicator
    FROM people pe
    JOIN policy_insured_detail i ON upper(rtrim(i.cert_nbr)) = pe.ck AND i.party_id = pe.party_id
    JOIN policy_version v ON upper(rtrim(v.cert_nbr)) = upper(rtrim(i.cert_nbr))
    JOIN insured_master m ON m.insrd_id = i.insrd_id
    WHERE v.prod_type <> 'GLOBAL'
       OR (v.prod_type = 'GLOBAL' AND upper(rtrim(v.mst_cert_nbr)) = upper(rtrim(v.cert_nbr)))
    UNION
    SELECT DISTINCT pe.request_id, CAST(pe.party_id AS BIGINT) AS party_id, rtrim(d.cert_nbr) AS cert_nbr, d.seq_nbr,
           d.ext_id AS external_id_only, d.dpd_insrd_id AS insured_id, 'D' AS insured_type, v.grp_name AS group_name,
           d.mst_insrd_id AS master_insured_id, m.name, m.dob AS date_of_birth,
           d.computed_effect_dt AS effective_date, d.computed_expire_dt AS expire_date, d.id_card_ind AS id_card_indicator
    FROM people pe
    JOIN policy_dependant_detail d ON upper(rtrim(d.cert_nbr)) = pe.ck AND d.party_id = pe.party_id
    JOIN policy_version v ON upper(rtrim(v.cert_nbr)) = upper(rtrim(d.cert_nbr)) AND v.seq_nbr = d.seq_nbr
    JOIN insured_master m ON m.insrd_id = d.dpd_insrd_id
    UNION
    SELECT DISTINCT pe.request_id, CAST(pe.party_id AS BIGINT) AS party_id, rtrim(i.cert_nbr) AS cert_nbr, i.seq_nbr,
           i.ext_id AS external_id_only, i.insrd_id AS insured_id, 'D' AS insured_type, CAST(NULL AS VARCHAR) AS group_name,
           mi.insrd_id AS master_insured_id, m.name, m.dob AS date_of_birth,
           coalesce(v.orig_dt, i.computed_effect_dt) AS effective_date,
           i.computed_expire_dt AS expire_date, i.id_card_ind AS id_card_indicator
    FROM people pe
    JOIN policy_insured_detail i ON upper(rtrim(i.cert_nbr)) = pe.ck AND i.party_id = pe.party_id
    JOIN policy_version v ON upper(rtrim(v.cert_nbr)) = upper(rtrim(i.cert_nbr)) AND v.seq_nbr = i.seq_nbr
         AND v.prod_type = 'GLOBAL' AND v.mst_cert_nbr IS NOT NULL
         AND upper(rtrim(v.mst_cert_nbr)) <> upper(rtrim(v.cert_nbr))
    JOIN insured_master m ON m.insrd_id = i.insrd_id
    JOIN policy_insured_detail mi ON upper(rtrim(mi.cert_nbr)) = upper(rtrim(v.mst_cert_nbr))
         AND mi.seq_nbr = (SELECT max(h.seq_nbr) FROM policy_version h
                           WHERE upper(rtrim(h.cert_nbr)) = upper(rtrim(v.mst_cert_nbr)))
),
dups AS (
    SELECT request_id FROM branches GROUP BY request_id, party_id, cert_nbr, seq_nbr HAVING count(*) > 1
),
insureds AS (
    SELECT * FROM branches WHERE request_id NOT IN (SELECT request_id FROM dups)
),
versions AS (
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
SELECT c.certificate_type, i.insured_type,
       CAST(count(*) AS BIGINT) AS card_count,
       CAST(count(DISTINCT i.request_id) AS BIGINT) AS request_count,
       CAST(sum(CASE WHEN c.certificate_type = 'GROUP' AND i.id_card_indicator = 0 AND c.invoice_frequency <> 'E'
                     THEN 0 ELSE 1 END) AS BIGINT) AS sendable_count
FROM insureds i JOIN certs c
  ON upper(rtrim(c.certificate_number)) = upper(rtrim(i.cert_nbr)) AND c.sequence_number = i.seq_nbr
GROUP BY c.certificate_type, i.insured_type
