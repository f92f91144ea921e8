-- Per year, the five countries with the largest absolute percentage change.
WITH s AS (
  SELECT c.country_name AS country, t.year, f.fx_rate,
         LAG(f.fx_rate) OVER (PARTITION BY c.country_name ORDER BY t.year, f.country_key) AS prev
  FROM wh_facts f
  JOIN wh_countries c ON f.country_key = c.country_key
  JOIN wh_years t ON f.time_key = t.time_key
), r AS (SELECT country, year, (fx_rate - prev) / NULLIF(prev, 0) * 100 AS pct FROM s),
ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY abs(pct) DESC, country) AS INTEGER) AS rank,
         country, pct AS fx_yoy_volatility_pct
  FROM r WHERE pct IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5
