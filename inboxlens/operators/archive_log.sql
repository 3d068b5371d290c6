-- The rows that stay in the log when old messages are archived.
SELECT message_id, direction, phone_number, message, received_at, read_at, status, source
FROM sms_messages
QUALIFY read_at IS NULL OR phone_number IS NOT NULL AND (
  rank() OVER (PARTITION BY phone_number ORDER BY received_at DESC NULLS FIRST) <= 50
  OR direction = 'outgoing'
     AND received_at = max(received_at) FILTER (direction = 'outgoing') OVER (PARTITION BY phone_number))
