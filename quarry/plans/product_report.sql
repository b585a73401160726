-- Requested products by key; keys arrive as text.
SELECT product_key, english_product_name FROM dim_product
WHERE product_key IN (SELECT CAST(trim(k) AS BIGINT) FROM (VALUES ('310'), ('1'), (' 2'), ('9999')) t(k))
