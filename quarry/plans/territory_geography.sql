-- Geographies with a territory, one row per geography key, from the columns folded into customers.
-- Geography columns are fixed per key; should they differ, the smallest row (NULLs first) is kept.
SELECT geography_key, city, state_province_code, state_province_name, country_region_code,
       country_region_name, sales_territory_group, sales_territory_region
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY geography_key
        ORDER BY city NULLS FIRST, state_province_code NULLS FIRST, state_province_name NULLS FIRST,
                 country_region_code NULLS FIRST, country_region_name NULLS FIRST,
                 sales_territory_group NULLS FIRST, sales_territory_region NULLS FIRST) AS rn
    FROM dim_customer
    WHERE geography_key IS NOT NULL AND sales_territory_key IS NOT NULL
) WHERE rn = 1
