-- Status of every card request, first rule that applies.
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
)
SELECT r.request_id,
       CASE WHEN r.cert_nbr IS NULL OR trim(r.cert_nbr) = '' THEN 'no_certificate'
            WHEN r.request_id IN (SELECT request_id FROM bad) THEN 'bad_party_list'
            WHEN NOT EXISTS (SELECT 1 FROM policy_version v WHERE upper(rtrim(v.cert_nbr)) = upper(rtrim(r.cert_nbr)))
                 THEN 'unknown_certificate'
            ELSE 'ok' END AS status
FROM id_card_request r
