-- The ten numbers with the most rows and their share of all rows.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, phone_number) AS BIGINT) AS position,
       phone_number, CAST(count(*) AS BIGINT) AS row_count,
       count(*) / (SELECT count(*) FROM sms_messages) AS share
FROM sms_messages WHERE phone_number IS NOT NULL
GROUP BY phone_number
QUALIFY position <= 10
