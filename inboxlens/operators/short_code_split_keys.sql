-- Prefixed short codes of the log and the rows under each of their two keys.
WITH p AS (
  SELECT DISTINCT phone_number AS prefixed, substr(phone_number, 3) AS bare
  FROM sms_messages WHERE starts_with(phone_number, '+1') AND length(phone_number) <= 8
)
SELECT p.prefixed, p.bare,
  (SELECT CAST(count(*) AS BIGINT) FROM sms_messages m WHERE m.phone_number = p.prefixed) AS prefixed_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM sms_messages m WHERE m.phone_number = p.bare) AS bare_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM sms_messages m WHERE m.phone_number = p.prefixed AND m.direction = 'outgoing') AS prefixed_outgoing,
  (SELECT CAST(count(*) AS BIGINT) FROM sms_messages m WHERE m.phone_number = p.bare AND m.direction = 'outgoing') AS bare_outgoing
FROM p
