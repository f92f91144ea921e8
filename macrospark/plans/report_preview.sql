-- First ten rows of the ordered year-over-year report.
WITH s AS (
  SELECT c.country_name AS country, t.year, f.fx_rate, f.gdp_growth_pct, f.inflation_rate_pct,
         LAG(f.fx_rate) OVER (PARTITION BY c.country_name ORDER BY t.year, f.country_key) AS prev
  FROM wh_facts f
  JOIN wh_countries c ON f.country_key = c.country_key
  JOIN wh_years t ON f.time_key = t.time_key
)
SELECT country, year, fx_rate, fx_rate - prev AS fx_net_change,
       (fx_rate - prev) / NULLIF(prev, 0) * 100 AS fx_yoy_volatility_pct,
       gdp_growth_pct, inflation_rate_pct
FROM s
ORDER BY country, year DESC
LIMIT 10
