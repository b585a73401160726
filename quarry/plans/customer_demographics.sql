-- Age in completed years as of 2025-02-28 and income group of every customer.
SELECT customer_key,
       CAST(year(DATE '2025-02-28') - year(birth_date)
            - CASE WHEN month(DATE '2025-02-28') < month(birth_date)
                     OR (month(DATE '2025-02-28') = month(birth_date) AND day(DATE '2025-02-28') < day(birth_date))
                   THEN 1 ELSE 0 END AS INTEGER) AS age,
       CASE WHEN yearly_income < 40000 THEN 'Low' WHEN yearly_income > 60000 THEN 'High' ELSE 'Moderate' END AS income_group
FROM dim_customer
