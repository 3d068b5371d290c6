-- Transcript of every number's last 50 rows.
WITH ranked AS (
  SELECT phone_number, (CASE WHEN direction = 'outgoing' THEN '→' ELSE '←' END) || ' [' ||
         coalesce(strftime(received_at, '%m-%d %H:%M'), '?') || ']' ||
         (CASE WHEN read_at IS NULL THEN ' *' ELSE '' END) || ' ' ||
         (CASE WHEN message IS NULL OR message = '' THEN '(no content)' ELSE message END) AS line,
         row_number() OVER (PARTITION BY phone_number ORDER BY received_at DESC NULLS FIRST, message_id DESC, direction ASC NULLS FIRST, message ASC NULLS FIRST, read_at ASC NULLS FIRST) AS r
  FROM sms_messages WHERE phone_number IS NOT NULL
), lines AS (
  SELECT phone_number, string_agg(line, chr(10) ORDER BY r DESC) AS body
  FROM ranked WHERE r <= 50 GROUP BY phone_number
), names AS (
  SELECT phone_number, min(name) AS name FROM contacts GROUP BY phone_number
)
SELECT l.phone_number,
       '# Thread with ' || coalesce(n.name, l.phone_number) || chr(10) || chr(10) || l.body
         || chr(10) || chr(10) || '* = unread' AS transcript
FROM lines l LEFT JOIN names n ON l.phone_number = n.phone_number
