-- Transcript of the busiest number's last 50 rows.
WITH target AS (SELECT (SELECT phone_number FROM sms_messages WHERE phone_number IS NOT NULL
   GROUP BY phone_number ORDER BY count(*) DESC, phone_number LIMIT 1) AS phone), ranked AS (
  SELECT (CASE WHEN direction = 'outgoing' THEN '→' ELSE '←' END) || ' [' ||
         coalesce(strftime(received_at, '%m-%d %H:%M'), '?') || ']' ||
         (CASE WHEN read_at IS NULL THEN ' *' ELSE '' END) || ' ' ||
         (CASE WHEN message IS NULL OR message = '' THEN '(no content)' ELSE message END) AS line, row_number() OVER (ORDER BY received_at DESC NULLS FIRST, message_id DESC, direction ASC NULLS FIRST, message ASC NULLS FIRST, read_at ASC NULLS FIRST) AS r
  FROM sms_messages WHERE phone_number = (SELECT phone FROM target)
), body AS (
  SELECT string_agg(line, chr(10) ORDER BY r DESC) AS body, count(*) AS n FROM ranked WHERE r <= 50
), nm AS (
  SELECT coalesce((SELECT min(name) FROM contacts WHERE phone_number = t.phone), t.phone, '?') AS name
  FROM target t
)
SELECT CASE WHEN b.n > 0 THEN '# Thread with ' || nm.name || chr(10) || chr(10) || b.body
         || chr(10) || chr(10) || '* = unread' ELSE 'No messages with ' || nm.name END AS transcript
FROM body b, nm
