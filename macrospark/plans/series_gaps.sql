-- Years missing strictly inside each country's stored history.
WITH y AS (
  SELECT DISTINCT c.country_name AS country, t.year
  FROM wh_facts f
  JOIN wh_countries c ON f.country_key = c.country_key
  JOIN wh_years t ON f.time_key = t.time_key
), spans AS (
  SELECT country, year AS prev_year, lead(year) OVER (PARTITION BY country ORDER BY year) AS next_year FROM y
)
SELECT country, CAST(g.missing_year AS INTEGER) AS missing_year, prev_year, next_year
FROM spans, LATERAL (SELECT unnest(range(prev_year + 1, next_year)) AS missing_year) g
WHERE next_year - prev_year > 1
