-- The country dimension after initialisation: stored rows when any exist, else the registry keyed from 100.
SELECT country_key, country_name, currency_code, region FROM wh_countries
UNION ALL
SELECT CAST(99 + row_number() OVER (ORDER BY ordinal, country_code) AS BIGINT), country_name, currency_code, region_name
FROM countries WHERE (SELECT count(*) FROM wh_countries) = 0
