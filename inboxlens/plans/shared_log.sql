-- The log with every accepted send and every mark-read request, whichever came first.
WITH resp AS (SELECT DISTINCT request_id, http_status, body, responded_at FROM responses),
sent AS (
  SELECT coalesce(CASE WHEN json_type(r.body) = 'OBJECT' THEN json_extract_string(r.body, '$.id') END, 'unknown') AS message_id,
         'outgoing' AS direction, o.phone_number, o.message, r.responded_at AS received_at,
         CAST(NULL AS TIMESTAMP) AS read_at, CAST(NULL AS VARCHAR) AS status, 'phone' AS source
  FROM outbox o JOIN resp r USING (request_id)
  WHERE o.user_approved AND o.phone_number IS NOT NULL AND o.message IS NOT NULL
    AND r.http_status BETWEEN 200 AND 299 AND json_valid(r.body)
), marks AS (
  SELECT requested_at, CASE WHEN starts_with(phone, '+1') AND length(phone) <= 8 THEN substr(phone, 3) ELSE phone END AS number
  FROM mark_requests
), log AS (
  SELECT l.*, (SELECT min(requested_at) FROM marks
               WHERE number = phone_number AND (received_at IS NULL OR requested_at >= received_at)) AS mark_at
  FROM (SELECT * FROM sms_messages UNION ALL SELECT * FROM sent) l
)
SELECT message_id, direction, phone_number, message, received_at, coalesce(read_at, mark_at) AS read_at,
       CASE WHEN read_at IS NULL AND mark_at IS NOT NULL THEN 'read' ELSE status END AS status, source
FROM log
