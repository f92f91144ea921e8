-- Percentage change for every report country in each year where some country has one.
WITH s AS (
  SELECT c.country_name AS country, t.year, f.fx_rate,
         LAG(f.fx_rate) OVER (PARTITION BY c.country_name ORDER BY t.year, f.country_key) AS prev
  FROM wh_facts f
  JOIN wh_countries c ON f.country_key = c.country_key
  JOIN wh_years t ON f.time_key = t.time_key
), r AS (SELECT country, year, (fx_rate - prev) / NULLIF(prev, 0) * 100 AS pct FROM s),
kept AS (SELECT DISTINCT year FROM r WHERE pct IS NOT NULL),
countries AS (SELECT DISTINCT country FROM r)
SELECT k.year, c.country, r.pct AS fx_yoy_volatility_pct
FROM kept k CROSS JOIN countries c
LEFT JOIN r ON r.year = k.year AND r.country = c.country
ORDER BY k.year, c.country
