-- Sessions split at gaps longer than 30 minutes.
WITH ordered AS (
  SELECT phone_number, direction, received_at,
         CASE WHEN lag(received_at) OVER w IS NULL
                OR received_at > lag(received_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM sms_messages WHERE phone_number IS NOT NULL AND received_at IS NOT NULL
  WINDOW w AS (PARTITION BY phone_number ORDER BY received_at)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY phone_number ORDER BY received_at, starts DESC
                              ROWS UNBOUNDED PRECEDING) AS session_no
  FROM ordered
)
SELECT phone_number, CAST(session_no AS BIGINT) AS session_no, min(received_at) AS started_at,
       max(received_at) AS ended_at, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE direction = 'incoming') AS BIGINT) AS incoming,
       CAST(count(*) FILTER (WHERE direction = 'outgoing') AS BIGINT) AS outgoing
FROM numbered GROUP BY phone_number, session_no
