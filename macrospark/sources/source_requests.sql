-- Rate requests for entities without overridden currencies; indicator requests per entity and indicator.
SELECT 'rate' AS kind, country_code, currency_code AS subject, 'fx_rate' AS measure,
       'https://fxq.example.invalid/2020-01-01..2026-12-31?from=USD&to=' || currency_code AS url
FROM countries
WHERE currency_code IS NOT NULL
  AND currency_code NOT IN (SELECT upper(regexp_replace(currency_code, '^\s+|\s+$', '', 'g')) FROM rate_overrides)
UNION ALL
SELECT 'indicator', c.country_code, c.source_code, s.measure,
       'https://devdata.example.invalid/v2/country/' || c.source_code || '/indicator/' || s.indicator_code
       || '?date=2020:2026&format=json&per_page=1000'
FROM countries c CROSS JOIN indicator_specs s
WHERE c.source_code IS NOT NULL
