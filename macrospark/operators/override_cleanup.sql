-- One override per cleaned currency and year: latest entry, then the greater non-NULL rate.
SELECT upper(regexp_replace(currency_code, '^\s+|\s+$', '', 'g')) AS currency_code, year,
       arg_max(fx_rate, (epoch_us(entered_at), coalesce(fx_rate, -1e308))) AS fx_rate,
       max(entered_at) AS entered_at
FROM rate_overrides GROUP BY 1, 2
