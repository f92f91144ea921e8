-- Yearly percentage change summarised per region.
WITH s AS (
  SELECT c.country_name AS country, c.region, t.year, f.fx_rate,
         LAG(f.fx_rate) OVER (PARTITION BY c.country_name ORDER BY t.year, f.country_key) AS prev
  FROM wh_facts f
  JOIN wh_countries c ON f.country_key = c.country_key
  JOIN wh_years t ON f.time_key = t.time_key
), r AS (SELECT region, year, (fx_rate - prev) / NULLIF(prev, 0) * 100 AS pct FROM s)
SELECT region, year, count(*) AS countries, count(pct) AS with_change,
       avg(pct) AS mean_pct, min(pct) AS min_pct, max(pct) AS max_pct
FROM r GROUP BY region, year
