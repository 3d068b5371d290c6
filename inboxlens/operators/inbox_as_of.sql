-- Conversation statistics as they stood at 2025-06-30 12:00.
WITH used AS (
  SELECT * FROM sms_messages WHERE received_at <= TIMESTAMP '2025-06-30 12:00:00'
), horizon AS (
  SELECT phone_number, max(received_at) AS last_sent_at FROM used
  WHERE direction = 'outgoing' GROUP BY phone_number
)
SELECT s.phone_number, max(s.received_at) AS last_activity,
       CAST(count(*) FILTER (WHERE s.direction = 'incoming') AS BIGINT) AS unread_count,
       CAST(count(*) FILTER (WHERE s.direction = 'incoming'
         AND (h.last_sent_at IS NULL OR s.received_at > h.last_sent_at)) AS BIGINT) AS truly_new_count
FROM used s LEFT JOIN horizon h ON s.phone_number = h.phone_number
WHERE s.read_at IS NULL OR s.read_at > TIMESTAMP '2025-06-30 12:00:00'
GROUP BY s.phone_number
