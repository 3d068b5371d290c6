-- One profile row per number.
SELECT phone_number, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       CAST(count(*) FILTER (WHERE direction = 'incoming') AS BIGINT) AS incoming,
       CAST(count(*) FILTER (WHERE direction = 'outgoing') AS BIGINT) AS outgoing,
       CAST(count(*) FILTER (WHERE direction IS NULL OR direction NOT IN ('incoming', 'outgoing')) AS BIGINT) AS other_direction,
       CAST(count(*) FILTER (WHERE direction = 'incoming' AND read_at IS NULL) AS BIGINT) AS unread_incoming,
       CAST(count(*) AS BIGINT) AS total_rows
FROM sms_messages WHERE phone_number IS NOT NULL GROUP BY phone_number
