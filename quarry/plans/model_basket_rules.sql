-- Association rules over the baskets of fiscal year 2022, from every subset of every basket.
WITH RECURSIVE lines AS (
    SELECT DISTINCT s.sales_order_number AS order_number, coalesce(p.model_name, p.english_product_name) AS model
    FROM internet_sales s
    JOIN dim_product p ON p.product_key = s.product_key
    JOIN dim_customer c ON c.customer_key = s.customer_key
    WHERE p.product_subcategory_key IS NOT NULL AND p.product_category_key IS NOT NULL
      AND c.geography_key IS NOT NULL AND c.sales_territory_key IS NOT NULL
      AND s.order_date_key BETWEEN 20210701 AND 20220631
),
subsets(order_number, items) AS (
    SELECT order_number, [model] FROM lines
    UNION ALL
    SELECT s.order_number, list_append(s.items, l.model)
    FROM subsets s JOIN lines l ON l.order_number = s.order_number AND l.model > s.items[-1]
),
sets AS (SELECT items, count(*) AS n FROM subsets GROUP BY items),
total AS (SELECT count(DISTINCT order_number) AS n FROM lines),
rules AS (
    SELECT list_filter(items, lambda x: x <> consequent) AS antecedent, consequent, n
    FROM (SELECT items, n, unnest(items) AS consequent FROM sets WHERE len(items) > 1 AND n >= 2)
)
SELECT r.antecedent, r.consequent, CAST(r.n AS BIGINT) AS order_count,
       r.n / t.n AS support,
       r.n / a.n AS confidence,
       (r.n / a.n) / (c.n / t.n) AS lift
FROM rules r
CROSS JOIN total t
JOIN sets a ON a.items = r.antecedent
JOIN sets c ON c.items = [r.consequent]
WHERE r.n / t.n >= 0.005 AND r.n / a.n >= 0.1
