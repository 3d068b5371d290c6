-- How quickly incoming rows were marked read, per number.
SELECT phone_number,
       CAST(count(*) FILTER (WHERE read_at >= received_at) AS BIGINT) AS read,
       CAST(count(*) FILTER (WHERE read_at < received_at) AS BIGINT) AS skewed,
       CAST(sum(epoch_us(read_at) - epoch_us(received_at)) FILTER (WHERE read_at >= received_at) AS DOUBLE)
         / count(*) FILTER (WHERE read_at >= received_at) / 1e6 AS mean_read_s,
       max(epoch_us(read_at) - epoch_us(received_at)) FILTER (WHERE read_at >= received_at) / 1e6 AS max_read_s
FROM sms_messages
WHERE direction = 'incoming' AND phone_number IS NOT NULL AND received_at IS NOT NULL
  AND read_at IS NOT NULL
GROUP BY phone_number
