-- Streamed to the end: one outgoing row per accepted request, received at its response time.
WITH resp AS (SELECT DISTINCT request_id, http_status, body, responded_at FROM responses)
SELECT coalesce(CASE WHEN json_valid(r.body) AND json_type(r.body) = 'OBJECT'
                     THEN json_extract_string(r.body, '$.id') END, 'unknown') AS message_id,
       'outgoing' AS direction, o.phone_number, o.message, r.responded_at AS received_at,
       CAST(NULL AS TIMESTAMP) AS read_at, CAST(NULL AS VARCHAR) AS status, 'phone' AS source
FROM outbox o JOIN resp r ON r.request_id = o.request_id
WHERE coalesce(o.user_approved, false) AND o.phone_number IS NOT NULL AND o.message IS NOT NULL
  AND r.http_status BETWEEN 200 AND 299 AND coalesce(json_valid(r.body), false)
