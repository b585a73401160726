-- Product version valid on each sale's order date, written as a correlated lookup.
SELECT s.sales_order_number, s.sales_order_line_number, s.revision_number, s.product_key, s.order_date,
       (SELECT min(v.product_key) FROM dim_product v
         WHERE v.product_alternate_key = p.product_alternate_key
           AND s.order_date IS NOT NULL
           AND (v.start_date IS NULL OR v.start_date <= s.order_date)
           AND (v.end_date IS NULL OR s.order_date < v.end_date)) AS valid_product_key
FROM internet_sales s LEFT JOIN dim_product p ON p.product_key = s.product_key
