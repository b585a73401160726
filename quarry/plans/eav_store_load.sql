-- Property rows with normalised ids, every stored row kept.
SELECT upper(regexp_replace(trim(source_id), '^\{|\}$', '', 'g')) AS source_id, upper(regexp_replace(trim(ptype_id), '^\{|\}$', '', 'g')) AS ptype_id, pak_value FROM eav_property
