-- Rows and distinct numbers per day and direction.
SELECT CAST(received_at AS DATE) AS day, direction, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT phone_number) AS BIGINT) AS numbers
FROM sms_messages WHERE received_at IS NOT NULL
GROUP BY ALL
