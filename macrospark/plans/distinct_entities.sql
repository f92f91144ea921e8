-- Countries occurring in the report, ascending by code point.
SELECT DISTINCT c.country_name AS country
FROM wh_facts f
JOIN wh_countries c ON f.country_key = c.country_key
JOIN wh_years t ON f.time_key = t.time_key
ORDER BY country
