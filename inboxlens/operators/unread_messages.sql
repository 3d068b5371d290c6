-- The first 30 messages nobody has seen yet: unread, and with no reply at or after them.
SELECT CAST(row_number() OVER feed AS BIGINT) AS position,
       coalesce(book.name, log.phone_number) AS sender, log.phone_number, log.message, log.received_at
FROM (
  SELECT *, count(*) FILTER (WHERE direction = 'outgoing' AND received_at IS NOT NULL) OVER answers AS answers
  FROM sms_messages
  WINDOW answers AS (PARTITION BY phone_number ORDER BY received_at ASC NULLS FIRST
                     RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
) AS log
LEFT JOIN contacts AS book USING (phone_number)
WHERE log.direction = 'incoming' AND log.read_at IS NULL AND (log.answers = 0 OR log.phone_number IS NULL)
WINDOW feed AS (ORDER BY log.received_at DESC NULLS FIRST, log.message_id DESC,
                coalesce(book.name, log.phone_number) ASC NULLS FIRST, log.message ASC NULLS FIRST)
QUALIFY position <= 30
