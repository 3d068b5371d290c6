-- The best-proven state of every sent request.
WITH sent AS (
  SELECT DISTINCT o.request_id, o.requested_at, r.responded_at,
         coalesce(CASE WHEN json_type(r.body) = 'OBJECT' THEN json_extract_string(r.body, '$.id') END, 'unknown') AS message_id
  FROM outbox o JOIN responses r USING (request_id)
  WHERE o.user_approved AND o.phone_number IS NOT NULL AND o.message IS NOT NULL
    AND r.http_status BETWEEN 200 AND 299 AND json_valid(r.body)
), told AS (
  SELECT s.*, e.occurred_at, list_position(['sms:delivered', 'sms:failed', 'sms:sent'], e.event) AS strength
  FROM sent s LEFT JOIN delivery_events e
    ON e.message_id = s.message_id AND s.message_id <> 'unknown' AND e.event IN ('sms:delivered', 'sms:failed', 'sms:sent')
)
SELECT request_id, message_id, coalesce(['delivered', 'failed', 'sent'][strength], 'accepted') AS state,
       coalesce(occurred_at, responded_at) AS state_at,
       date_diff('microsecond', requested_at, coalesce(occurred_at, responded_at)) / 1e6 AS wait_s
FROM told
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY strength NULLS LAST, occurred_at) = 1
