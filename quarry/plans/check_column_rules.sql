-- Violations of declared column rules, one row per rule, zero counts included.
SELECT 'internet_sales' AS table_name, c AS column_name, r AS rule, v AS violations FROM (
    SELECT
        count(*) FILTER (WHERE product_key IS NULL) AS a1,
        count(*) FILTER (WHERE customer_key IS NULL) AS a2,
        count(*) FILTER (WHERE sales_order_number IS NULL) AS a3,
        count(*) FILTER (WHERE sales_amount IS NULL) AS a4,
        count(*) FILTER (WHERE length(sales_order_number) > 20) AS b1,
        count(*) FILTER (WHERE length(carrier_tracking_number) > 25) AS b2,
        count(*) FILTER (WHERE length(customer_po_number) > 25) AS b3,
        count(*) FILTER (WHERE sales_order_line_number NOT BETWEEN 0 AND 255) AS c1,
        count(*) FILTER (WHERE revision_number NOT BETWEEN 0 AND 255) AS c2
    FROM internet_sales
) UNPIVOT (v FOR k IN (
    a1 AS 'product_key|not_null', a2 AS 'customer_key|not_null', a3 AS 'sales_order_number|not_null',
    a4 AS 'sales_amount|not_null', b1 AS 'sales_order_number|max_length', b2 AS 'carrier_tracking_number|max_length',
    b3 AS 'customer_po_number|max_length', c1 AS 'sales_order_line_number|range', c2 AS 'revision_number|range'
)), LATERAL (SELECT split_part(k, '|', 1) AS c, split_part(k, '|', 2) AS r)
UNION ALL
SELECT 'dim_customer', c, r, v FROM (
    SELECT
        count(*) FILTER (WHERE customer_alternate_key IS NULL) AS a1,
        count(*) FILTER (WHERE length(customer_alternate_key) > 15) AS b1,
        count(*) FILTER (WHERE length(first_name) > 50) AS b2,
        count(*) FILTER (WHERE length(last_name) > 50) AS b3,
        count(*) FILTER (WHERE length(email_address) > 50) AS b4,
        count(*) FILTER (WHERE length(phone) > 20) AS b5,
        count(*) FILTER (WHERE length(address_line1) > 120) AS b6,
        count(*) FILTER (WHERE total_children NOT BETWEEN 0 AND 255) AS c1,
        count(*) FILTER (WHERE number_children_at_home NOT BETWEEN 0 AND 255) AS c2,
        count(*) FILTER (WHERE number_cars_owned NOT BETWEEN 0 AND 255) AS c3
    FROM dim_customer
) UNPIVOT (v FOR k IN (
    a1 AS 'customer_alternate_key|not_null', b1 AS 'customer_alternate_key|max_length', b2 AS 'first_name|max_length',
    b3 AS 'last_name|max_length', b4 AS 'email_address|max_length', b5 AS 'phone|max_length',
    b6 AS 'address_line1|max_length', c1 AS 'total_children|range', c2 AS 'number_children_at_home|range',
    c3 AS 'number_cars_owned|range'
)), LATERAL (SELECT split_part(k, '|', 1) AS c, split_part(k, '|', 2) AS r)
UNION ALL
SELECT 'dim_product', c, r, v FROM (
    SELECT
        count(*) FILTER (WHERE english_product_name IS NULL) AS a1,
        count(*) FILTER (WHERE color IS NULL) AS a2,
        count(*) FILTER (WHERE length(english_product_name) > 50) AS b1,
        count(*) FILTER (WHERE length(model_name) > 50) AS b2,
        count(*) FILTER (WHERE length(english_description) > 400) AS b3,
        count(*) FILTER (WHERE length(product_alternate_key) > 25) AS b4
    FROM dim_product
) UNPIVOT (v FOR k IN (
    a1 AS 'english_product_name|not_null', a2 AS 'color|not_null', b1 AS 'english_product_name|max_length',
    b2 AS 'model_name|max_length', b3 AS 'english_description|max_length', b4 AS 'product_alternate_key|max_length'
)), LATERAL (SELECT split_part(k, '|', 1) AS c, split_part(k, '|', 2) AS r)
