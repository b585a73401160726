-- Stored totals of the sales fact per order date, customer and currency.
SELECT order_date, customer_key, currency_key,
       CAST(sum(CAST(discount_amount AS DECIMAL(38,12))) AS DOUBLE) AS total_discount_amount,
       CAST(sum(product_standard_cost) AS DECIMAL(19,4)) AS total_product_standard_cost,
       CAST(sum(total_product_cost) AS DECIMAL(19,4)) AS total_total_product_cost,
       CAST(sum(sales_amount) AS DECIMAL(19,4)) AS total_sales_amount,
       CAST(count(*) AS BIGINT) AS record_count
FROM internet_sales
GROUP BY order_date, customer_key, currency_key
