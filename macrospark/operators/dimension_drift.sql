-- Registry entities without a stored key, stale stored names, changed currencies.
SELECT 'unkeyed' AS issue, c.country_name, CAST(NULL AS BIGINT) AS country_key
FROM countries c WHERE c.country_name NOT IN (SELECT country_name FROM wh_countries)
UNION ALL
SELECT 'stale', w.country_name, w.country_key
FROM wh_countries w WHERE w.country_name NOT IN (SELECT country_name FROM countries)
UNION ALL
SELECT 'currency', c.country_name, w.country_key
FROM countries c JOIN wh_countries w ON c.country_name = w.country_name
WHERE c.currency_code IS DISTINCT FROM w.currency_code
