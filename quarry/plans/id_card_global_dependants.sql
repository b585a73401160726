-- Dependants of GLOBAL certificates with another master; the master id comes from the master's latest version.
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
)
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
