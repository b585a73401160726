-- Dependants (type D) from the dependant table at their own version.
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
SELECT DISTINCT pe.request_id, CAST(pe.party_id AS BIGINT) AS party_id, rtrim(d.cert_nbr) AS cert_nbr, d.seq_nbr,
           d.ext_id AS external_id_only, d.dpd_insrd_id AS insured_id, 'D' AS insured_type, v.grp_name AS group_name,
           d.mst_insrd_id AS master_insured_id, m.name, m.dob AS date_of_birth,
           d.computed_effect_dt AS effective_date, d.computed_expire_dt AS expire_date, d.id_card_ind AS id_card_indicator
    FROM people pe
    JOIN policy_dependant_detail d ON upper(rtrim(d.cert_nbr)) = pe.ck AND d.party_id = pe.party_id
    JOIN policy_version v ON upper(rtrim(v.cert_nbr)) = upper(rtrim(d.cert_nbr)) AND v.seq_nbr = d.seq_nbr
    JOIN insured_master m ON m.insrd_id = d.dpd_insrd_id
