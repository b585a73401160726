-- One row per case having every required property; the largest value per property.
WITH cs AS (
    SELECT upper(regexp_replace(trim(ct_id), '^\{|\}$', '', 'g')) AS ct_id, ct_id AS raw_ct_id, upper(regexp_replace(trim(ctype_id), '^\{|\}$', '', 'g')) AS ctype_id, ctype_id AS raw_ctype_id, case_tag FROM eav_case
),
p AS (SELECT upper(regexp_replace(trim(source_id), '^\{|\}$', '', 'g')) AS source_id, upper(regexp_replace(trim(ptype_id), '^\{|\}$', '', 'g')) AS ptype_id, pak_value FROM eav_property),
r AS (SELECT upper(regexp_replace(trim(source_id), '^\{|\}$', '', 'g')) AS source_id, upper(regexp_replace(trim(rtype_id), '^\{|\}$', '', 'g')) AS rtype_id, upper(regexp_replace(trim(entity_id), '^\{|\}$', '', 'g')) AS entity_id FROM eav_relation),
piv AS (
    SELECT source_id,
           max(CASE WHEN ptype_id = '7A10C0DE-0000-4A00-8000-000000000001' THEN pak_value END) AS client_code,
           max(CASE WHEN ptype_id = '7A10C0DE-0000-4A00-8000-000000000002' THEN pak_value END) AS product,
           max(CASE WHEN ptype_id = '7A10C0DE-0000-4A00-8000-000000000003' THEN pak_value END) AS appointment_type,
           max(CASE WHEN ptype_id = '7A10C0DE-0000-4A00-8000-000000000004' THEN pak_value END) AS registration_number,
           max(CASE WHEN ptype_id = '7A10C0DE-0000-4A00-8000-000000000005' THEN pak_value END) AS appointment_date,
           max(CASE WHEN ptype_id = '7A10C0DE-0000-4A00-8000-000000000006' THEN pak_value END) AS appointment_location,
           count(*) FILTER (WHERE ptype_id = '7A10C0DE-0000-4A00-8000-000000000001') AS n1,
           count(*) FILTER (WHERE ptype_id = '7A10C0DE-0000-4A00-8000-000000000002') AS n2,
           count(*) FILTER (WHERE ptype_id = '7A10C0DE-0000-4A00-8000-000000000003') AS n3,
           count(*) FILTER (WHERE ptype_id = '7A10C0DE-0000-4A00-8000-000000000004') AS n4,
           count(*) FILTER (WHERE ptype_id = '7A10C0DE-0000-4A00-8000-000000000005') AS n5
    FROM p GROUP BY source_id
)
SELECT cs.raw_ct_id AS ct_id, cs.raw_ctype_id AS ctype_id, cs.case_tag, client_code, product, appointment_type,
       registration_number, appointment_date, appointment_location
FROM cs JOIN piv ON piv.source_id = cs.ct_id
WHERE n1 > 0 AND n2 > 0 AND n3 > 0 AND n4 > 0 AND n5 > 0
