-- Fact rows with orphan keys, repeated keys or NaN measures.
WITH k AS (SELECT country_key, time_key, count(*) AS n FROM wh_facts GROUP BY ALL)
SELECT 'orphan_country' AS check_name,
       (SELECT count(*) FROM wh_facts WHERE country_key NOT IN (SELECT country_key FROM wh_countries)) AS failing_rows
UNION ALL SELECT 'orphan_time',
       (SELECT count(*) FROM wh_facts WHERE time_key NOT IN (SELECT time_key FROM wh_years))
UNION ALL SELECT 'duplicate_key', (SELECT coalesce(sum(n), 0) FROM k WHERE n > 1)
UNION ALL SELECT 'nan_measure',
       (SELECT count(*) FROM wh_facts WHERE isnan(fx_rate) OR isnan(gdp_growth_pct) OR isnan(inflation_rate_pct))
