-- Earlier of order and ship date with the one-sided NULL rule: any NULL gives the ship date.
SELECT sales_order_number, sales_order_line_number, revision_number, order_date, ship_date,
       CASE WHEN order_date <= ship_date THEN order_date ELSE ship_date END AS earliest_date
FROM internet_sales
