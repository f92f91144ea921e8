-- Years in which at least one country has a percentage change.
WITH s AS (
  SELECT c.country_name AS country, t.year, f.fx_rate,
         LAG(f.fx_rate) OVER (PARTITION BY c.country_name ORDER BY t.year, f.country_key) AS prev
  FROM wh_facts f
  JOIN wh_countries c ON f.country_key = c.country_key
  JOIN wh_years t ON f.time_key = t.time_key
)
SELECT DISTINCT year FROM s WHERE (fx_rate - prev) / NULLIF(prev, 0) * 100 IS NOT NULL ORDER BY year
