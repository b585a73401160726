-- Contact sheet of every agent: one row for each combination of marketing address, business phone and fax.
WITH address AS (
    SELECT agent_id, e.* FROM (SELECT agent_id, unnest(addresses) AS e FROM agent)
    WHERE upper(rtrim(e.usage_code, ' ')) = 'MKTG'
),
number AS (
    SELECT agent_id, upper(rtrim(e.type_code, ' ')) AS kind, e.phone_number, e.extension
    FROM (SELECT agent_id, unnest(phones) AS e FROM agent)
    WHERE upper(rtrim(e.usage_code, ' ')) = 'BIZNIS' AND e.active_ind = 1 AND e.primary_ind = 1
),
contact AS (
    SELECT agent_id, upper(rtrim(e.type_code, ' ')) AS kind, e.econtact, e.active_ind,
           e.primary_ind
    FROM (SELECT agent_id, unnest(econtacts) AS e FROM agent)
    WHERE upper(rtrim(e.usage_code, ' ')) = 'BIZNIS'
),
email AS (
    SELECT agent_id, econtact FROM contact WHERE kind = 'EMAIL'
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY primary_ind NULLS FIRST, econtact NULLS FIRST) = 1
),
url AS (
    SELECT agent_id, econtact FROM contact WHERE kind = 'URL' AND active_ind = 1
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY primary_ind NULLS FIRST, econtact NULLS FIRST) = 1
)
SELECT DISTINCT a.agent_id, coalesce(a.contact_name, a.agent_name, '') AS agent_name,
       d.line1 AS address_line1, d.line2 AS address_line2, d.city AS address_city, d.state_desc AS address_state,
       d.country_desc AS address_country, d.postal_code AS address_postal_code,
       p.phone_number AS phone, p.extension AS phone_extension, f.phone_number AS fax, email.econtact AS email, url.econtact AS url
FROM agent a
LEFT JOIN address d ON d.agent_id = a.agent_id
LEFT JOIN number p ON p.agent_id = a.agent_id AND p.kind = 'PHONE'
LEFT JOIN number f ON f.agent_id = a.agent_id AND f.kind = 'FAX'
LEFT JOIN email ON email.agent_id = a.agent_id
LEFT JOIN url ON url.agent_id = a.agent_id
