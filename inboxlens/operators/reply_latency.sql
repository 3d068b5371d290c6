-- Answered incoming rows and reply delays per number.
WITH x AS (
  SELECT i.phone_number,
         (SELECT min(o.received_at) FROM sms_messages o
          WHERE o.phone_number = i.phone_number AND o.direction = 'outgoing'
            AND o.received_at >= i.received_at) AS reply_at,
         i.received_at
  FROM sms_messages i
  WHERE i.direction = 'incoming' AND i.phone_number IS NOT NULL AND i.received_at IS NOT NULL
)
SELECT phone_number, CAST(count(*) AS BIGINT) AS incoming, CAST(count(reply_at) AS BIGINT) AS answered,
       CAST(sum(epoch_us(reply_at) - epoch_us(received_at)) AS DOUBLE)
         / count(reply_at) / 1e6 AS mean_latency_s,
       max(epoch_us(reply_at) - epoch_us(received_at)) / 1e6 AS max_latency_s
FROM x GROUP BY phone_number
