-- Texts whose latest attempt failed, with the run of failures that it ends.
WITH attempts AS (
  SELECT o.*, CASE
      WHEN r.request_id IS NULL THEN NULL
      WHEN r.http_status IS NULL THEN 'timeout'
      WHEN r.http_status NOT BETWEEN 200 AND 299 OR r.body IS NULL THEN 'gateway'
      WHEN json_type(r.body) = 'OBJECT' AND (
        SELECT bool_or(e.event = 'sms:failed') AND NOT bool_or(e.event = 'sms:delivered') FROM delivery_events e
        WHERE e.message_id = json_extract_string(r.body, '$.id')) THEN 'delivery' END AS cause
  FROM outbox o LEFT JOIN (
    SELECT DISTINCT request_id, http_status, CASE WHEN json_valid(body) THEN body END AS body FROM responses
  ) r USING (request_id)
  WHERE o.user_approved AND o.phone_number IS NOT NULL AND o.message IS NOT NULL
), runs AS (
  SELECT *, count(*) FILTER (WHERE cause IS NULL) OVER (
    PARTITION BY phone_number, message ORDER BY requested_at DESC, request_id DESC) AS later_good
  FROM attempts
)
SELECT arg_max(request_id, (requested_at, request_id)) AS request_id, phone_number, message,
       arg_max(cause, (requested_at, request_id)) AS cause, count(*) AS failures, min(requested_at) AS failing_since
FROM runs WHERE later_good = 0
GROUP BY phone_number, message
