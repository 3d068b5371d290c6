-- The typed log holds every source row unchanged.
SELECT message_id, direction, phone_number, message, received_at, read_at, status, source
FROM sms_messages
