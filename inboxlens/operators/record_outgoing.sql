-- The log plus one outgoing row per accepted request, received at 2025-12-31 12:00.
WITH resp AS (SELECT DISTINCT request_id, http_status, body, responded_at FROM responses)
SELECT message_id, direction, phone_number, message, received_at, read_at, status, source FROM sms_messages
UNION ALL
SELECT coalesce(CASE WHEN json_valid(r.body) AND json_type(r.body) = 'OBJECT'
                   THEN json_extract_string(r.body, '$.id') END, 'unknown') AS message_id, 'outgoing', o.phone_number, o.message, TIMESTAMP '2025-12-31 12:00:00', NULL, NULL, 'phone'
FROM outbox o JOIN resp r ON r.request_id = o.request_id
WHERE (coalesce(o.user_approved, false) AND o.phone_number IS NOT NULL AND o.message IS NOT NULL) AND r.http_status BETWEEN 200 AND 299 AND coalesce(json_valid(r.body), false)
