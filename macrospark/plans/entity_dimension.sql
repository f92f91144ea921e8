-- Surrogate keys from 100 in registry order.
SELECT CAST(99 + row_number() OVER (ORDER BY ordinal, country_code) AS INTEGER) AS country_key,
       country_name, currency_code, region_name AS region
FROM countries
