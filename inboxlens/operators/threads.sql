-- Every number's last 50 rows, numbered oldest first.
WITH ranked AS (
  SELECT phone_number, direction, message, received_at, read_at,
         row_number() OVER (PARTITION BY phone_number ORDER BY received_at DESC NULLS FIRST, message_id DESC, direction ASC NULLS FIRST, message ASC NULLS FIRST, read_at ASC NULLS FIRST) AS r
  FROM sms_messages WHERE phone_number IS NOT NULL
)
SELECT phone_number, CAST(count(*) OVER (PARTITION BY phone_number) - r + 1 AS BIGINT) AS position,
       direction, message, received_at, read_at
FROM ranked WHERE r <= 50
