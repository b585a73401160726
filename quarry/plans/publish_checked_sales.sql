-- The published clean fact: the rows of the clean sales lines, in their published columns.
WITH d AS (SELECT DISTINCT * FROM internet_sales),
top AS (
    SELECT *, max(revision_number) OVER (PARTITION BY sales_order_number, sales_order_line_number) AS top_rev
    FROM d
),
at_top AS (
    SELECT *, count(*) OVER (PARTITION BY sales_order_number, sales_order_line_number) AS n
    FROM top WHERE revision_number = top_rev
)
SELECT product_key, order_date_key, customer_key, currency_key, sales_order_number, sales_order_line_number,
       revision_number, order_quantity, extended_amount, sales_amount, order_date
FROM at_top WHERE n = 1
