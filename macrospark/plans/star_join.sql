-- Stored facts with both dimensions; orphan keys drop.
SELECT f.country_key, c.country_name, c.currency_code, c.region, t.year,
       f.fx_rate, f.gdp_growth_pct, f.inflation_rate_pct
FROM wh_facts f
JOIN wh_countries c ON f.country_key = c.country_key
JOIN wh_years t ON f.time_key = t.time_key
