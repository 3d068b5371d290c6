-- Every stored number with its kind, its unified form and how often each table has it.
WITH stored AS (
  SELECT phone_number, 1 AS log, 0 AS book FROM sms_messages
  UNION ALL SELECT phone_number, 0, 1 FROM contacts
), bare AS (
  SELECT phone_number, regexp_replace(phone_number, '[-. ()]', '', 'g') AS s, sum(log) AS log_rows, sum(book) AS contact_rows
  FROM stored WHERE phone_number IS NOT NULL GROUP BY ALL
)
SELECT phone_number,
       CASE WHEN regexp_full_match(s, '(1|\+1)?[0-9]{10}') THEN 'personal'
            WHEN regexp_full_match(s, '(\+1)?[0-9]{5,6}') THEN 'short_code' ELSE 'other' END AS kind,
       CASE kind WHEN 'personal' THEN '+1' || right(s, 10)
                 WHEN 'short_code' THEN regexp_replace(s, '^\+1', '') ELSE phone_number END AS unified,
       CAST(log_rows AS BIGINT) AS log_rows, CAST(contact_rows AS BIGINT) AS contact_rows
FROM bare
