-- Dated incoming messages with no reply at or after them, per number, with its smallest saved name.
SELECT phone_number,
       coalesce((SELECT min(name) FROM contacts WHERE contacts.phone_number = said.phone_number), phone_number)
         AS contact_name,
       CAST(count(*) AS BIGINT) AS waiting, min(received_at) AS waiting_since, max(received_at) AS last_incoming_at
FROM sms_messages AS said
WHERE direction = 'incoming' AND phone_number IS NOT NULL AND received_at IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM sms_messages AS reply
  WHERE reply.phone_number = said.phone_number AND reply.direction = 'outgoing'
    AND reply.received_at >= said.received_at)
GROUP BY phone_number
