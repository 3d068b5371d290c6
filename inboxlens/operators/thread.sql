-- The busiest number's last 50 rows, numbered oldest first.
WITH ranked AS (
  SELECT direction, message, received_at, read_at,
         row_number() OVER (ORDER BY received_at DESC NULLS FIRST, message_id DESC, direction ASC NULLS FIRST, message ASC NULLS FIRST, read_at ASC NULLS FIRST) AS r
  FROM sms_messages WHERE phone_number = (SELECT phone_number FROM sms_messages WHERE phone_number IS NOT NULL
   GROUP BY phone_number ORDER BY count(*) DESC, phone_number LIMIT 1)
)
SELECT CAST(count(*) OVER () - r + 1 AS BIGINT) AS position, direction, message, received_at, read_at
FROM ranked WHERE r <= 50
