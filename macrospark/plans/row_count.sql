-- Rows of the stored country dimension.
SELECT count(*) AS n FROM wh_countries
