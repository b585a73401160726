-- Party-list tokens that are not 32-bit integers, with their request and position.
WITH tok AS (
    SELECT request_id, CAST(pos AS INTEGER) AS position, raw, trim(raw) AS t
    FROM (
        SELECT request_id,
               unnest(string_split(party_list, ',')) AS raw,
               generate_subscripts(string_split(party_list, ','), 1) AS pos
        FROM id_card_request WHERE party_list IS NOT NULL
    )
)
SELECT request_id, position, raw AS token FROM tok
WHERE NOT (t = '' OR (regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
