-- Unread and truly new counts, taken afresh at every moment at which they could change.
WITH dated AS (
  SELECT phone_number, direction, received_at, read_at FROM sms_messages WHERE received_at IS NOT NULL
), moments AS (
  SELECT phone_number, received_at AS t FROM dated
  UNION SELECT phone_number, read_at FROM dated WHERE read_at > received_at
), with_reply AS (
  SELECT m.phone_number, t, max(received_at) AS sent_at
  FROM moments m LEFT JOIN dated d ON d.phone_number = m.phone_number AND direction = 'outgoing' AND received_at <= t
  GROUP BY ALL
), counted AS (
  SELECT m.phone_number, t, count(received_at) AS u,
         count(received_at) FILTER (sent_at IS NULL OR received_at > sent_at) AS n
  FROM with_reply m LEFT JOIN dated d
    ON d.phone_number IS NOT DISTINCT FROM m.phone_number AND direction = 'incoming'
   AND received_at <= t AND (read_at IS NULL OR read_at > t)
  GROUP BY ALL
), changed AS (
  SELECT * FROM counted
  QUALIFY (u, n) IS DISTINCT FROM lag((u, n)) OVER (PARTITION BY phone_number ORDER BY t)
), spans AS (
  SELECT phone_number, t AS valid_from, lead(t) OVER (PARTITION BY phone_number ORDER BY t) AS valid_to,
         u AS unread_count, n AS truly_new_count
  FROM changed
)
SELECT * FROM spans WHERE unread_count > 0
