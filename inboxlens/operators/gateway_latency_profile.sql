-- Gateway answer time by status class.
WITH resp AS (SELECT DISTINCT request_id, http_status, body, responded_at FROM responses), x AS (
  SELECT CASE WHEN r.http_status IS NULL THEN 'timeout'
              WHEN r.http_status BETWEEN 200 AND 299 THEN '2xx'
              WHEN r.http_status BETWEEN 300 AND 399 THEN '3xx'
              WHEN r.http_status BETWEEN 400 AND 499 THEN '4xx'
              WHEN r.http_status BETWEEN 500 AND 599 THEN '5xx' ELSE 'other' END AS status_class,
         epoch_us(r.responded_at) - epoch_us(o.requested_at) AS latency_us
  FROM resp r JOIN outbox o ON o.request_id = r.request_id
)
SELECT status_class, CAST(count(*) AS BIGINT) AS requests,
       CAST(sum(latency_us) AS DOUBLE) / count(latency_us) / 1e6 AS mean_latency_s,
       max(latency_us) / 1e6 AS max_latency_s
FROM x GROUP BY status_class
