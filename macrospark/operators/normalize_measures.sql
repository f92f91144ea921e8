-- Stored facts with NaN measures as NULL.
SELECT country_key, time_key,
       CASE WHEN isnan(fx_rate) THEN NULL ELSE fx_rate END AS fx_rate,
       CASE WHEN isnan(gdp_growth_pct) THEN NULL ELSE gdp_growth_pct END AS gdp_growth_pct,
       CASE WHEN isnan(inflation_rate_pct) THEN NULL ELSE inflation_rate_pct END AS inflation_rate_pct
FROM wh_facts
