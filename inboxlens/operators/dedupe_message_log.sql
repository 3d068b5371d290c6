-- Distinct rows of the log with their number of copies.
SELECT message_id, direction, phone_number, message, received_at, read_at, status, source,
       CAST(count(*) AS BIGINT) AS copies
FROM sms_messages GROUP BY ALL
