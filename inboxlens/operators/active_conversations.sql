-- Every number with unread incoming messages, once per saved contact, in list order.
WITH log AS (
  SELECT phone_number, direction, read_at, received_at,
         phone_number IS NULL OR count(*) FILTER (WHERE direction = 'outgoing' AND received_at IS NOT NULL) OVER (
           PARTITION BY phone_number ORDER BY received_at ASC NULLS FIRST
           RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) = 0 AS unanswered
  FROM sms_messages
), listed AS (
  SELECT phone_number, max(received_at) AS last_activity,
         sum(CAST(direction IS NOT DISTINCT FROM 'incoming' AS BIGINT)) AS unread,
         sum(CAST(direction IS NOT DISTINCT FROM 'incoming' AND unanswered AS BIGINT)) AS fresh
  FROM log WHERE read_at IS NULL
  GROUP BY ALL HAVING unread > 0
)
SELECT CAST(row_number() OVER (ORDER BY last_activity DESC NULLS FIRST, listed.phone_number ASC NULLS FIRST,
                               coalesce(name, listed.phone_number) ASC NULLS FIRST) AS BIGINT) AS position,
       listed.phone_number, coalesce(name, listed.phone_number) AS contact_name, last_activity,
       CAST(unread AS BIGINT) AS unread_count, CAST(fresh AS BIGINT) AS truly_new_count
FROM listed LEFT JOIN contacts ON contacts.phone_number = listed.phone_number
