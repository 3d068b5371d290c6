-- Requests per request day and outcome.
WITH resp AS (SELECT DISTINCT request_id, http_status, body, responded_at FROM responses)
SELECT CAST(o.requested_at AS DATE) AS day, CASE WHEN NOT (coalesce(o.user_approved, false) AND o.phone_number IS NOT NULL AND o.message IS NOT NULL) THEN 'blocked'
              WHEN r.request_id IS NULL THEN 'pending'
              WHEN r.http_status BETWEEN 200 AND 299 AND coalesce(json_valid(r.body), false) THEN 'sent'
              ELSE 'failed' END AS outcome, CAST(count(*) AS BIGINT) AS requests
FROM outbox o LEFT JOIN resp r ON r.request_id = o.request_id
GROUP BY ALL
