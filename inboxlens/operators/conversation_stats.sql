-- Per conversation with an unread row: latest unread time, unread incoming
-- count, and unread incoming rows with no outgoing row at or after them.
SELECT s.phone_number,
       max(s.received_at) AS last_activity,
       CAST(count(*) FILTER (WHERE s.direction = 'incoming') AS BIGINT) AS unread_count,
       CAST(count(*) FILTER (
         WHERE s.direction = 'incoming' AND NOT EXISTS (
           SELECT 1 FROM sms_messages o
           WHERE o.phone_number = s.phone_number
             AND o.direction = 'outgoing'
             AND o.received_at IS NOT NULL
             AND (s.received_at IS NULL OR s.received_at <= o.received_at))) AS BIGINT)
         AS truly_new_count
FROM sms_messages s
WHERE s.read_at IS NULL
GROUP BY s.phone_number
