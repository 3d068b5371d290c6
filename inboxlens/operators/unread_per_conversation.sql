-- The last five unseen messages of every number.
SELECT phone_number, CAST(row_number() OVER newest AS BIGINT) AS position, message_id, message, received_at
FROM sms_messages AS said
WHERE direction = 'incoming' AND read_at IS NULL AND phone_number IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM sms_messages AS reply
  WHERE reply.phone_number = said.phone_number AND reply.direction = 'outgoing'
    AND reply.received_at >= coalesce(said.received_at, reply.received_at))
WINDOW newest AS (PARTITION BY phone_number
                  ORDER BY received_at DESC NULLS FIRST, message_id DESC, message ASC NULLS FIRST)
QUALIFY position <= 5
