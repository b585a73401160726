-- Declared key values held by two or more stored rows; NULL counts as a value.
SELECT 'internet_sales' AS table_name, 'sales_line' AS key_name,
       [sales_order_number, CAST(sales_order_line_number AS VARCHAR)] AS key_value, count(*) AS row_count
FROM internet_sales GROUP BY sales_order_number, sales_order_line_number HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer', 'customer_key', [CAST(customer_key AS VARCHAR)], count(*)
FROM dim_customer GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer', 'alternate_key', [customer_alternate_key], count(*)
FROM dim_customer GROUP BY customer_alternate_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', 'product_key', [CAST(product_key AS VARCHAR)], count(*)
FROM dim_product GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', 'version', [product_alternate_key, strftime(start_date, '%Y-%m-%d %H:%M:%S')], count(*)
FROM dim_product GROUP BY product_alternate_key, start_date HAVING count(*) > 1
UNION ALL
SELECT 'policy_version', 'version', [upper(rtrim(cert_nbr)), CAST(seq_nbr AS VARCHAR)], count(*)
FROM policy_version GROUP BY upper(rtrim(cert_nbr)), seq_nbr HAVING count(*) > 1
UNION ALL
SELECT 'insured_master', 'insrd_id', [CAST(insrd_id AS VARCHAR)], count(*)
FROM insured_master GROUP BY insrd_id HAVING count(*) > 1
