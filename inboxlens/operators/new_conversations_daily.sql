-- Numbers seen for the first time per day.
WITH first AS (
  SELECT phone_number, min(received_at) AS t FROM sms_messages
  WHERE phone_number IS NOT NULL AND received_at IS NOT NULL GROUP BY phone_number
)
SELECT CAST(f.t AS DATE) AS day, CAST(count(*) AS BIGINT) AS new_numbers,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM sms_messages m WHERE m.phone_number = f.phone_number
           AND m.received_at = f.t AND m.direction = 'incoming')) AS BIGINT) AS first_incoming
FROM first f GROUP BY 1
