-- Backlog at the end of every day, checked day by day against all rows.
WITH days AS (
  SELECT CAST(d AS DATE) AS day, CAST(d AS DATE) + 1 AS e
  FROM range((SELECT CAST(min(received_at) AS DATE) FROM sms_messages),
             (SELECT CAST(max(received_at) AS DATE) FROM sms_messages) + INTERVAL 1 DAY,
             INTERVAL 1 DAY) t(d)
), per_day AS (
  SELECT d.day, s.phone_number, s.received_at,
         (SELECT max(o.received_at) FROM sms_messages o
          WHERE o.phone_number = s.phone_number AND o.direction = 'outgoing'
            AND o.received_at < d.e) AS hz
  FROM days d JOIN sms_messages s
    ON s.received_at < d.e AND (s.read_at IS NULL OR s.read_at >= d.e)
  WHERE s.direction = 'incoming'
), agg AS (
  SELECT day, count(*) AS unread_incoming,
         count(*) FILTER (WHERE hz IS NULL OR received_at > hz) AS truly_new,
         count(DISTINCT coalesce(phone_number, chr(0))) FILTER (WHERE hz IS NULL OR received_at > hz) AS conv
  FROM per_day GROUP BY day
)
SELECT d.day, CAST(coalesce(a.unread_incoming, 0) AS BIGINT) AS unread_incoming,
       CAST(coalesce(a.truly_new, 0) AS BIGINT) AS truly_new,
       CAST(coalesce(a.conv, 0) AS BIGINT) AS conversations_with_new
FROM days d LEFT JOIN agg a ON a.day = d.day
