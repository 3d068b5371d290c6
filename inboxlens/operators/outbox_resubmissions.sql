-- Requests repeating an earlier request's number and text within an hour.
WITH prev AS (
  SELECT a.request_id, b.request_id AS previous_request_id,
         (CAST(epoch_us(a.requested_at) - epoch_us(b.requested_at) AS DOUBLE) / 1e6) AS gap_s, b.user_approved AS previous_approved,
         row_number() OVER (PARTITION BY a.request_id ORDER BY b.requested_at DESC, b.request_id DESC) AS k
  FROM outbox a JOIN outbox b
    ON a.phone_number = b.phone_number AND a.message = b.message
   AND b.requested_at < a.requested_at
   AND b.requested_at >= a.requested_at - INTERVAL 60 MINUTE
)
SELECT request_id, previous_request_id, gap_s, previous_approved FROM prev WHERE k = 1
