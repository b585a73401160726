-- Non-NULL child values with no parent row, per reference, with the number of child rows.
SELECT 'internet_sales' AS child_table, 'sales_product' AS fk_name, product_key AS orphan_value, count(*) AS row_count
FROM internet_sales WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL)
GROUP BY product_key
UNION ALL
SELECT 'internet_sales', 'sales_customer', customer_key, count(*)
FROM internet_sales WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)
GROUP BY customer_key
UNION ALL
SELECT 'policy_insured_detail', 'insured_person', insrd_id, count(*)
FROM policy_insured_detail WHERE insrd_id IS NOT NULL AND insrd_id NOT IN (SELECT insrd_id FROM insured_master WHERE insrd_id IS NOT NULL)
GROUP BY insrd_id
UNION ALL
SELECT 'policy_dependant_detail', 'dependant_person', dpd_insrd_id, count(*)
FROM policy_dependant_detail WHERE dpd_insrd_id IS NOT NULL AND dpd_insrd_id NOT IN (SELECT insrd_id FROM insured_master WHERE insrd_id IS NOT NULL)
GROUP BY dpd_insrd_id
UNION ALL
SELECT 'policy_dependant_detail', 'dependant_master', mst_insrd_id, count(*)
FROM policy_dependant_detail WHERE mst_insrd_id IS NOT NULL AND mst_insrd_id NOT IN (SELECT insrd_id FROM insured_master WHERE insrd_id IS NOT NULL)
GROUP BY mst_insrd_id
