-- Ids labelling more than one distinct row.
SELECT message_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sms_messages d WHERE d.message_id = m.message_id)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT phone_number) AS BIGINT) AS numbers
FROM sms_messages m GROUP BY message_id
HAVING (SELECT count(*) FROM (SELECT DISTINCT * FROM sms_messages d WHERE d.message_id = m.message_id)) >= 2
