-- The first country's report rows (code-point order), newest year first.
WITH s AS (
  SELECT c.country_name AS country, t.year, f.fx_rate, f.gdp_growth_pct, f.inflation_rate_pct,
         LAG(f.fx_rate) OVER (PARTITION BY c.country_name ORDER BY t.year, f.country_key) AS prev
  FROM wh_facts f
  JOIN wh_countries c ON f.country_key = c.country_key
  JOIN wh_years t ON f.time_key = t.time_key
)
SELECT year AS reporting_year, fx_rate AS exchange_rate_base_usd,
       fx_rate - prev AS net_currency_change,
       (fx_rate - prev) / NULLIF(prev, 0) * 100 AS yoy_volatility_pct,
       gdp_growth_pct AS gdp_growth_rate_pct, inflation_rate_pct AS cpi_inflation_rate_pct
FROM s
WHERE country = (SELECT min(country) FROM s)
ORDER BY year DESC
