-- First sales line per customer, missing order dates first.
SELECT customer_key, order_date, sales_order_number, sales_order_line_number, revision_number, product_key, sales_amount
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_key
        ORDER BY order_date ASC NULLS FIRST, sales_order_number, sales_order_line_number, revision_number,
                 product_key, sales_amount) AS rn
    FROM internet_sales
) WHERE rn = 1
