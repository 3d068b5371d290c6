-- Every word with the numbers that have it.
WITH said AS (
  SELECT phone_number, received_at,
         unnest(list_distinct(list_transform(regexp_extract_all(message, '\p{M}*[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*'), lambda w: lower(w)))) AS word
  FROM sms_messages WHERE phone_number IS NOT NULL
)
SELECT word, phone_number, count(*) AS messages, max(received_at) AS last_at,
       count(*) OVER (PARTITION BY word) AS conversations
FROM said GROUP BY word, phone_number
