-- The send job's receipt per request.
WITH resp AS (SELECT DISTINCT request_id, http_status, body, responded_at FROM responses), names AS (
  SELECT phone_number, min(name) AS name FROM contacts GROUP BY phone_number
), x AS (
  SELECT o.request_id, o.message, coalesce(n.name, o.phone_number) AS contact_name,
         CASE WHEN NOT (coalesce(o.user_approved, false) AND o.phone_number IS NOT NULL AND o.message IS NOT NULL) THEN 'blocked'
              WHEN r.request_id IS NULL THEN 'pending'
              WHEN r.http_status BETWEEN 200 AND 299 AND coalesce(json_valid(r.body), false) THEN 'sent'
              ELSE 'failed' END AS outcome, coalesce(CASE WHEN json_valid(r.body) AND json_type(r.body) = 'OBJECT'
                   THEN json_extract_string(r.body, '$.id') END, 'unknown') AS mid,
         CASE WHEN length(o.message) > 50 THEN substr(o.message, 1, 50) || '...' ELSE o.message END AS preview
  FROM outbox o
  LEFT JOIN resp r ON r.request_id = o.request_id
  LEFT JOIN names n ON n.phone_number = o.phone_number
)
SELECT request_id, outcome, contact_name, preview,
       CASE WHEN outcome = 'sent' THEN mid END AS message_id,
       CASE WHEN outcome = 'sent' THEN 'Sent to ' || contact_name || ': "' || preview || '"' || chr(10)
            || 'Message ID: ' || mid END AS receipt
FROM x
