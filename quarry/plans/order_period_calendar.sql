-- Order periods with a zero-filled label, the reporting date on day 25 and a line count.
SELECT CAST(order_date_key // 10000 AS INTEGER) AS calendar_year,
       CAST((order_date_key // 100) % 100 AS INTEGER) AS month,
       CAST(order_date_key // 10000 AS VARCHAR) || '-' || lpad(CAST((order_date_key // 100) % 100 AS VARCHAR), 2, '0') AS month_label,
       make_timestamp(CAST(order_date_key // 10000 AS BIGINT), CAST((order_date_key // 100) % 100 AS BIGINT), 25, 0, 0, 0) AS reporting_date,
       CAST(count(*) AS BIGINT) AS line_count
FROM internet_sales GROUP BY 1, 2, 3, 4
