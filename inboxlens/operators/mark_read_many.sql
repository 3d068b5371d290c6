-- The log after applying every mark-read request at 2025-12-31 12:00.
WITH targets AS (
  SELECT DISTINCT CASE WHEN starts_with(phone, '+1') AND length(phone) <= 8 THEN substr(phone, 3) ELSE phone END AS t FROM mark_requests WHERE phone IS NOT NULL
)
SELECT message_id, direction, phone_number, message, received_at,
       CASE WHEN read_at IS NULL AND phone_number IN (SELECT t FROM targets) THEN TIMESTAMP '2025-12-31 12:00:00' ELSE read_at END AS read_at,
       CASE WHEN read_at IS NULL AND phone_number IN (SELECT t FROM targets) THEN 'read' ELSE status END AS status,
       source
FROM sms_messages
