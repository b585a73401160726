-- Each case's insured entities with their inmate number, birth date and gender.
WITH cs AS (
    SELECT upper(regexp_replace(trim(ct_id), '^\{|\}$', '', 'g')) AS ct_id, ct_id AS raw_ct_id, upper(regexp_replace(trim(ctype_id), '^\{|\}$', '', 'g')) AS ctype_id, ctype_id AS raw_ctype_id, case_tag FROM eav_case
),
p AS (SELECT upper(regexp_replace(trim(source_id), '^\{|\}$', '', 'g')) AS source_id, upper(regexp_replace(trim(ptype_id), '^\{|\}$', '', 'g')) AS ptype_id, pak_value FROM eav_property),
r AS (SELECT upper(regexp_replace(trim(source_id), '^\{|\}$', '', 'g')) AS source_id, upper(regexp_replace(trim(rtype_id), '^\{|\}$', '', 'g')) AS rtype_id, upper(regexp_replace(trim(entity_id), '^\{|\}$', '', 'g')) AS entity_id FROM eav_relation),
links AS (
    SELECT DISTINCT source_id, entity_id FROM r WHERE rtype_id = '3E1A7105-0000-4B00-9000-000000000001'
)
SELECT cs.raw_ct_id AS ct_id, cs.case_tag, l.entity_id,
       (SELECT max(pak_value) FROM p WHERE p.source_id = l.entity_id AND p.ptype_id = '7A10C0DE-0000-4A00-8000-000000000007') AS inmate_number,
       (SELECT max(pak_value) FROM p WHERE p.source_id = l.entity_id AND p.ptype_id = '7A10C0DE-0000-4A00-8000-000000000008') AS date_of_birth,
       (SELECT max(pak_value) FROM p WHERE p.source_id = l.entity_id AND p.ptype_id = '7A10C0DE-0000-4A00-8000-000000000009') AS gender
FROM cs JOIN links l ON l.source_id = cs.ct_id
