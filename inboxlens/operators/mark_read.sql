-- The log after marking the busiest number read at 2025-12-31 12:00.
WITH target AS (SELECT CASE WHEN starts_with((SELECT phone_number FROM sms_messages WHERE phone_number IS NOT NULL
   GROUP BY phone_number ORDER BY count(*) DESC, phone_number LIMIT 1), '+1') AND length((SELECT phone_number FROM sms_messages WHERE phone_number IS NOT NULL
   GROUP BY phone_number ORDER BY count(*) DESC, phone_number LIMIT 1)) <= 8 THEN substr((SELECT phone_number FROM sms_messages WHERE phone_number IS NOT NULL
   GROUP BY phone_number ORDER BY count(*) DESC, phone_number LIMIT 1), 3) ELSE (SELECT phone_number FROM sms_messages WHERE phone_number IS NOT NULL
   GROUP BY phone_number ORDER BY count(*) DESC, phone_number LIMIT 1) END AS t)
SELECT message_id, direction, phone_number, message, received_at,
       CASE WHEN phone_number = (SELECT t FROM target) AND read_at IS NULL THEN TIMESTAMP '2025-12-31 12:00:00' ELSE read_at END AS read_at,
       CASE WHEN phone_number = (SELECT t FROM target) AND read_at IS NULL THEN 'read' ELSE status END AS status,
       source
FROM sms_messages
