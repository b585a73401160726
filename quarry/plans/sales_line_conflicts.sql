-- Order lines with two different rows at their highest revision.
WITH d AS (SELECT DISTINCT * FROM internet_sales),
top AS (
    SELECT *, max(revision_number) OVER (PARTITION BY sales_order_number, sales_order_line_number) AS top_rev
    FROM d
),
at_top AS (
    SELECT *, count(*) OVER (PARTITION BY sales_order_number, sales_order_line_number) AS n
    FROM top WHERE revision_number = top_rev
)
SELECT * EXCLUDE (top_rev, n) FROM at_top WHERE n > 1
