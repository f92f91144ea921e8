-- The cleaned override series of every entity whose currency has overrides.
WITH o AS (
  SELECT upper(regexp_replace(currency_code, '^\s+|\s+$', '', 'g')) AS currency_code, year,
         arg_max(fx_rate, (epoch_us(entered_at), coalesce(fx_rate, -1e308))) AS fx_rate
  FROM rate_overrides GROUP BY 1, 2)
SELECT c.country_code, o.year, o.fx_rate FROM countries c JOIN o ON c.currency_code = o.currency_code
