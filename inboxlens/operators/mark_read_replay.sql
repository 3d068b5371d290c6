-- The log after replaying each mark-read request at its own time.
WITH reqs AS (
  SELECT request_id, requested_at, CASE WHEN starts_with(phone, '+1') AND length(phone) <= 8 THEN substr(phone, 3) ELSE phone END AS t FROM mark_requests
), marked AS (
  SELECT m.*, (SELECT min(q.requested_at) FROM reqs q
               WHERE q.t = m.phone_number
                 AND (m.received_at IS NULL OR q.requested_at >= m.received_at)) AS mark_at
  FROM sms_messages m
)
SELECT message_id, direction, phone_number, message, received_at,
       CASE WHEN read_at IS NULL AND mark_at IS NOT NULL THEN mark_at ELSE read_at END AS read_at,
       CASE WHEN read_at IS NULL AND mark_at IS NOT NULL THEN 'read' ELSE status END AS status,
       source
FROM marked
