-- Conversation statistics with +1-prefixed short codes merged into the bare form.
WITH m AS (
  SELECT CASE WHEN starts_with(phone_number, '+1') AND length(phone_number) <= 8 THEN substr(phone_number, 3) ELSE phone_number END AS phone_number, direction, received_at, read_at
  FROM sms_messages
), horizon AS (
  SELECT phone_number, max(received_at) AS last_sent_at FROM m
  WHERE direction = 'outgoing' AND received_at IS NOT NULL GROUP BY phone_number
)
SELECT s.phone_number, max(s.received_at) AS last_activity,
       CAST(count(*) FILTER (WHERE s.direction = 'incoming') AS BIGINT) AS unread_count,
       CAST(count(*) FILTER (WHERE s.direction = 'incoming'
         AND (h.last_sent_at IS NULL OR s.received_at > h.last_sent_at)) AS BIGINT) AS truly_new_count
FROM m s LEFT JOIN horizon h ON s.phone_number = h.phone_number
WHERE s.read_at IS NULL
GROUP BY s.phone_number
