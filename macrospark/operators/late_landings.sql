-- Landing lateness per source and UTC request date over distinct responses.
WITH r AS (
  SELECT DISTINCT ON (response_id) 'rate' AS source, response_id, requested_at, landed_at FROM rate_responses
  UNION ALL
  SELECT DISTINCT ON (response_id) 'indicator', response_id, requested_at, landed_at FROM indicator_responses
), l AS (
  SELECT source, CAST(timezone('UTC', requested_at) AS DATE) AS request_date,
         epoch_us(landed_at) - epoch_us(requested_at) AS lag_us FROM r
)
SELECT source, request_date, count(*) AS responses,
       CAST(sum(CASE WHEN lag_us > 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_responses,
       max(CAST(trunc(lag_us / 1000000) AS BIGINT)) AS max_lag_seconds
FROM l GROUP BY source, request_date
