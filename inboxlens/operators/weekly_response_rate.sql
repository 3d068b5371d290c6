-- Incoming messages per week and how many got a reply within each deadline.
WITH x AS (
  SELECT CAST(date_trunc('week', i.received_at) AS DATE) AS week,
         (SELECT min(o.received_at) FROM sms_messages o
          WHERE o.phone_number = i.phone_number AND o.direction = 'outgoing'
            AND o.received_at >= i.received_at) AS reply_at,
         i.received_at
  FROM sms_messages i
  WHERE i.direction = 'incoming' AND i.phone_number IS NOT NULL AND i.received_at IS NOT NULL
), d AS (
  SELECT week, CAST(epoch_us(reply_at) - epoch_us(received_at) AS DOUBLE) / 1e6 AS s FROM x
)
SELECT week, CAST(count(*) AS BIGINT) AS incoming,
       CAST(count(*) FILTER (WHERE s <= 300) AS BIGINT) AS answered_5m,
       CAST(count(*) FILTER (WHERE s <= 3600) AS BIGINT) AS answered_1h,
       CAST(count(*) FILTER (WHERE s <= 86400) AS BIGINT) AS answered_1d,
       CAST(count(s) AS BIGINT) AS answered,
       count(*) FILTER (WHERE s <= 3600) / count(*) AS rate_1h
FROM d GROUP BY week
