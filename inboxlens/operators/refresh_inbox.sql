-- Conversations with unread incoming messages, once accepted sends are in the log and requests have marked it.
WITH log AS (
  SELECT phone_number, direction, received_at, read_at FROM sms_messages
  UNION ALL
  SELECT o.phone_number, 'outgoing', r.responded_at, NULL
  FROM outbox o JOIN (SELECT DISTINCT * FROM responses) r USING (request_id)
  WHERE o.user_approved AND o.phone_number IS NOT NULL AND o.message IS NOT NULL
    AND r.http_status BETWEEN 200 AND 299 AND json_valid(r.body)
), marks AS (
  SELECT regexp_replace(phone, '^\+1(.{0,6})$', '\1', 's') AS phone_number, max(requested_at) AS last_mark
  FROM mark_requests GROUP BY ALL
), replies AS (
  SELECT phone_number, max(received_at) AS replied FROM log WHERE direction = 'outgoing' GROUP BY ALL
), unread AS (
  SELECT log.*, replied FROM log
  LEFT JOIN marks USING (phone_number) LEFT JOIN replies USING (phone_number)
  WHERE read_at IS NULL AND (last_mark IS NULL OR received_at > last_mark)
)
SELECT u.phone_number, coalesce(c.name, u.phone_number) AS contact_name, u.last_activity, u.unread_count, u.truly_new_count
FROM (
  SELECT phone_number, max(received_at) AS last_activity, count(*) FILTER (direction = 'incoming') AS unread_count,
         count(*) FILTER (direction = 'incoming' AND (replied IS NULL OR received_at > replied)) AS truly_new_count
  FROM unread GROUP BY phone_number
) u LEFT JOIN contacts c ON c.phone_number = u.phone_number
WHERE u.unread_count > 0
