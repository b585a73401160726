-- Why each claim of source 14 lacks its registration: the first condition that none of its cases meets.
WITH waiting AS (
    SELECT claim_authorization_id, form_id, upper(rtrim(form_id, ' ')) AS tag FROM claim_authorization
    WHERE claim_source_id = 14 AND y_reg_num IS NULL
),
cases AS (
    SELECT upper(trim(ct_id, ' {}')) AS id, upper(rtrim(case_tag, ' ')) AS tag,
           upper(trim(ctype_id, ' {}')) = '5B1E0A10-0C0A-4E11-9A01-00000000CA5E' AS of_type
    FROM eav_case
),
property AS (
    SELECT upper(trim(source_id, ' {}')) AS id, right(upper(trim(ptype_id, ' {}')), 1) AS kind, pak_value AS v FROM eav_property
    WHERE upper(trim(ptype_id, ' {}')) LIKE '7A10C0DE-0000-4A00-8000-00000000000_'
),
tested AS (
    SELECT c.*,
           EXISTS (SELECT 1 FROM property p WHERE p.id = c.id AND p.kind = '1' AND upper(rtrim(p.v, ' ')) = 'NWCB') AS client,
           (SELECT count(DISTINCT p.kind) FROM property p WHERE p.id = c.id AND p.kind IN ('2', '3', '4', '5')) = 4 AS complete,
           EXISTS (SELECT 1 FROM eav_relation r WHERE upper(trim(r.source_id, ' {}')) = c.id
                   AND upper(trim(r.rtype_id, ' {}')) = '3E1A7105-0000-4B00-9000-000000000001') AS insured
    FROM cases c WHERE c.tag IN (SELECT tag FROM waiting)
),
offers AS (
    SELECT DISTINCT t.tag, left(p.v, 20) AS registration
    FROM tested t JOIN property p ON p.id = t.id AND p.kind = '4'
    WHERE t.of_type AND t.client AND t.complete AND t.insured AND rtrim(left(p.v, 20), ' ') <> ''
),
by_tag AS (
    SELECT w.tag,
           (SELECT list(registration ORDER BY registration) FROM offers o WHERE o.tag = w.tag) AS registrations,
           (SELECT count(*) FROM tested t WHERE t.tag = w.tag) AS n,
           (SELECT count(*) FROM tested t WHERE t.tag = w.tag AND of_type) AS n_type,
           (SELECT count(*) FROM tested t WHERE t.tag = w.tag AND of_type AND client) AS n_client,
           (SELECT count(*) FROM tested t WHERE t.tag = w.tag AND of_type AND client AND complete) AS n_complete,
           (SELECT count(*) FROM tested t WHERE t.tag = w.tag AND of_type AND client AND complete AND insured) AS n_insured
    FROM (SELECT DISTINCT tag FROM waiting) w
)
SELECT w.claim_authorization_id, w.form_id,
       CASE WHEN n = 0 THEN 'no_case' WHEN n_type = 0 THEN 'case_type' WHEN n_client = 0 THEN 'client'
            WHEN n_complete = 0 THEN 'property' WHEN n_insured = 0 THEN 'insured'
            WHEN registrations IS NULL THEN 'blank_registration'
            WHEN len(registrations) = 1 THEN 'ready' ELSE 'conflict' END AS reason,
       coalesce(registrations, []) AS registrations
FROM waiting w JOIN by_tag b ON b.tag = w.tag
