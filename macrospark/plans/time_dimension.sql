-- The stored years when the country dimension has rows, else 2020..2026 keyed from 200.
SELECT time_key, year FROM wh_years WHERE (SELECT count(*) FROM wh_countries) > 0
UNION ALL
SELECT CAST(y - 2020 + 200 AS BIGINT), CAST(y AS INTEGER) FROM range(2020, 2027) g(y)
WHERE (SELECT count(*) FROM wh_countries) = 0
