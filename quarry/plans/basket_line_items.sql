-- Basket nested table: order lines of fiscal year 2022 with their model.
WITH base AS (
    SELECT p.product_category_name AS english_product_category_name,
           coalesce(p.model_name, p.english_product_name) AS model,
           s.customer_key,
           c.sales_territory_group AS region,
           CAST(year(DATE '2025-02-28') - year(c.birth_date)
                - CASE WHEN month(DATE '2025-02-28') < month(c.birth_date)
                         OR (month(DATE '2025-02-28') = month(c.birth_date) AND day(DATE '2025-02-28') < day(c.birth_date))
                       THEN 1 ELSE 0 END AS INTEGER) AS age,
           CASE WHEN c.yearly_income < 40000 THEN 'Low' WHEN c.yearly_income > 60000 THEN 'High' ELSE 'Moderate' END AS income_group,
           CAST(s.order_date_key // 10000 AS INTEGER) AS calendar_year,
           CAST(s.order_date_key // 10000 + CASE WHEN (s.order_date_key // 100) % 100 >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
           CAST((s.order_date_key // 100) % 100 AS INTEGER) AS month,
           s.sales_order_number AS order_number,
           s.sales_order_line_number AS line_number,
           s.order_quantity AS quantity,
           s.extended_amount AS amount
    FROM internet_sales s
    JOIN dim_product p ON p.product_key = s.product_key
    JOIN dim_customer c ON c.customer_key = s.customer_key
    WHERE p.product_subcategory_key IS NOT NULL AND p.product_category_key IS NOT NULL
      AND c.geography_key IS NOT NULL AND c.sales_territory_key IS NOT NULL
)
SELECT order_number, line_number, model FROM base WHERE fiscal_year = 2022
