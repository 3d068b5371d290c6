-- The log with +1-prefixed short codes in their bare form.
SELECT message_id, direction, CASE WHEN starts_with(phone_number, '+1') AND length(phone_number) <= 8 THEN substr(phone_number, 3) ELSE phone_number END AS phone_number, message, received_at,
       read_at, status, source
FROM sms_messages
