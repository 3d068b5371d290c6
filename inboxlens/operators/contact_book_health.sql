-- Per saved number: format class, saved rows, exact log rows, short-code twin saved.
WITH saved AS (
  SELECT phone_number, count(*) AS saved_rows FROM contacts GROUP BY phone_number
)
SELECT s.phone_number,
       CASE WHEN regexp_full_match(s.phone_number, '\+1[0-9]{10}') THEN 'e164'
            WHEN regexp_full_match(s.phone_number, '[0-9]{5,6}') THEN 'short_code'
            WHEN regexp_full_match(s.phone_number, '\+1[0-9]{5,6}') THEN 'prefixed_short_code'
            ELSE 'other' END AS number_format,
       CAST(s.saved_rows AS BIGINT) AS saved_rows,
       CAST((SELECT count(*) FROM sms_messages m WHERE m.phone_number = s.phone_number) AS BIGINT) AS log_rows,
       EXISTS (SELECT 1 FROM saved t WHERE
                 (regexp_full_match(s.phone_number, '[0-9]{5,6}') AND t.phone_number = '+1' || s.phone_number)
              OR (regexp_full_match(s.phone_number, '\+1[0-9]{5,6}') AND t.phone_number = substr(s.phone_number, 3))) AS twin_saved
FROM saved s
