-- Each landed rate response once.
SELECT DISTINCT ON (response_id) * FROM rate_responses ORDER BY response_id
