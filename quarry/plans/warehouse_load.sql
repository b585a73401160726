-- Rows read, distinct, quarantined and loaded per warehouse table.
WITH s AS (SELECT DISTINCT * FROM internet_sales),
s_bad AS (
    SELECT * FROM s
    WHERE (sales_order_number, sales_order_line_number) IN (
              SELECT (sales_order_number, sales_order_line_number) FROM s
              GROUP BY sales_order_number, sales_order_line_number HAVING count(*) > 1)
       OR product_key NOT IN (SELECT product_key FROM dim_product)
       OR customer_key NOT IN (SELECT customer_key FROM dim_customer)
),
c AS (SELECT DISTINCT * FROM dim_customer),
c_bad AS (
    SELECT * FROM c
    WHERE customer_key IN (SELECT customer_key FROM c GROUP BY customer_key HAVING count(*) > 1)
       OR customer_alternate_key IN (SELECT customer_alternate_key FROM c GROUP BY customer_alternate_key HAVING count(*) > 1)
),
p AS (SELECT DISTINCT * FROM dim_product),
p_bad AS (
    SELECT * FROM p
    WHERE product_key IN (SELECT product_key FROM p GROUP BY product_key HAVING count(*) > 1)
       OR EXISTS (SELECT 1 FROM (SELECT product_alternate_key AS a, start_date AS d FROM p
                                 GROUP BY product_alternate_key, start_date HAVING count(*) > 1) x
                  WHERE x.a IS NOT DISTINCT FROM p.product_alternate_key AND x.d IS NOT DISTINCT FROM p.start_date)
)
SELECT 'internet_sales' AS table_name, CAST((SELECT count(*) FROM internet_sales) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM s) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM s_bad) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM s) - (SELECT count(*) FROM s_bad) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM c), (SELECT count(*) FROM c_bad),
       (SELECT count(*) FROM c) - (SELECT count(*) FROM c_bad)
UNION ALL
SELECT 'dim_product', (SELECT count(*) FROM dim_product), (SELECT count(*) FROM p), (SELECT count(*) FROM p_bad),
       (SELECT count(*) FROM p) - (SELECT count(*) FROM p_bad)
