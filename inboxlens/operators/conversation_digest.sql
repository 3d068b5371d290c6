-- The conversation list rendered as numbered text lines.
WITH unread AS (
  SELECT phone_number, direction, received_at, phone_number IS NULL OR NOT EXISTS (
    SELECT 1 FROM sms_messages AS reply
    WHERE reply.phone_number = said.phone_number AND reply.direction = 'outgoing'
      AND reply.received_at >= coalesce(said.received_at, reply.received_at)) AS unanswered
  FROM sms_messages AS said WHERE read_at IS NULL
), active AS (
  SELECT coalesce(any_value(name), unread.phone_number) AS contact_name, max(received_at) AS last_activity,
         count(*) FILTER (WHERE direction = 'incoming' AND unanswered) AS truly_new_count,
         row_number() OVER (ORDER BY max(received_at) DESC NULLS FIRST, unread.phone_number ASC NULLS FIRST,
           coalesce(any_value(name), unread.phone_number) ASC NULLS FIRST) AS position
  FROM unread LEFT JOIN (SELECT row_number() OVER () AS saved, * FROM contacts) AS book
    ON book.phone_number = unread.phone_number
  GROUP BY unread.phone_number, saved
  HAVING count(*) FILTER (WHERE direction = 'incoming') > 0
)
SELECT CAST(1 AS BIGINT) AS line_no,
       CASE WHEN (SELECT count(*) FROM active) > 0 THEN '# Active Conversations'
            ELSE 'No unread conversations.' END AS line
UNION ALL
SELECT CAST(2 AS BIGINT), '' WHERE (SELECT count(*) FROM active) > 0
UNION ALL
SELECT CAST(position + 2 AS BIGINT),
       '- **' || coalesce(contact_name, '?') || '**: ' || CAST(truly_new_count AS VARCHAR) || ' new | last: '
       || coalesce(strftime(last_activity, '%Y-%m-%d %H:%M'), '?')
FROM active
