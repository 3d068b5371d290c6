-- Unseen messages by age at 2025-12-31 12:00, in six buckets.
WITH waiting AS (
  SELECT coalesce(phone_number, chr(0)) AS number,
         date_diff('microsecond', received_at, TIMESTAMP '2025-12-31 12:00:00') / 3.6e9 AS hours
  FROM sms_messages AS said
  WHERE direction = 'incoming' AND read_at IS NULL AND NOT EXISTS (
    SELECT 1 FROM sms_messages AS reply
    WHERE reply.phone_number = said.phone_number AND reply.direction = 'outgoing'
      AND reply.received_at >= coalesce(said.received_at, reply.received_at))
), buckets(bucket, least, below) AS (
  VALUES ('future', -1e18, 0), ('under_1h', 0, 1), ('1h_to_1d', 1, 24), ('1d_to_7d', 24, 168),
         ('7d_plus', 168, 1e18), ('undated', NULL, NULL)
)
SELECT bucket, CAST(count(number) AS BIGINT) AS messages, CAST(count(DISTINCT number) AS BIGINT) AS conversations
FROM buckets LEFT JOIN waiting ON (hours >= least AND hours < below) OR (hours IS NULL AND least IS NULL)
GROUP BY bucket
