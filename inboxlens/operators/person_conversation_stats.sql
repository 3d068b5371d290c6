-- Conversation statistics summed per contact cluster.
WITH RECURSIVE edges AS (
  SELECT DISTINCT phone_number,
         lower(regexp_replace(name, '^[ \t\n\r\f\x{0B}]+|[ \t\n\r\f\x{0B}]+$', '', 'g')) AS k
  FROM contacts
), used AS (SELECT * FROM edges WHERE k IS NOT NULL AND k <> ''),
links AS (
  SELECT DISTINCT a.phone_number AS a, b.phone_number AS b FROM used a JOIN used b ON a.k = b.k
), reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
), clusters AS (
  SELECT a AS phone_number, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size FROM reach GROUP BY a
), horizon AS (
  SELECT phone_number, max(received_at) AS last_sent_at
  FROM sms_messages
  WHERE direction = 'outgoing' AND received_at IS NOT NULL
  GROUP BY phone_number
), stats AS (
  SELECT s.phone_number, max(s.received_at) AS last_activity,
         count(*) FILTER (WHERE s.direction = 'incoming') AS unread_count,
         count(*) FILTER (WHERE s.direction = 'incoming'
           AND (h.last_sent_at IS NULL OR s.received_at > h.last_sent_at)) AS truly_new_count
  FROM sms_messages s LEFT JOIN horizon h ON s.phone_number = h.phone_number
  WHERE s.read_at IS NULL AND s.phone_number IS NOT NULL GROUP BY s.phone_number
)
SELECT coalesce(c.cluster_id, s.phone_number) AS cluster_id, CAST(count(*) AS BIGINT) AS numbers,
       max(s.last_activity) AS last_activity, CAST(sum(s.unread_count) AS BIGINT) AS unread_count,
       CAST(sum(s.truly_new_count) AS BIGINT) AS truly_new_count
FROM stats s LEFT JOIN clusters c ON c.phone_number = s.phone_number
GROUP BY 1
