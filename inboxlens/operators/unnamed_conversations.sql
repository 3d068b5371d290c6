-- Log numbers without any contact row.
SELECT phone_number, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE direction = 'incoming') AS BIGINT) AS incoming,
       max(received_at) AS last_received_at
FROM sms_messages m
WHERE phone_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.phone_number = m.phone_number)
GROUP BY phone_number
