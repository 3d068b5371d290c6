-- One acknowledgement per mark-read request with the rows it marked.
WITH reqs AS (
  SELECT request_id, requested_at, phone, CASE WHEN starts_with(phone, '+1') AND length(phone) <= 8 THEN substr(phone, 3) ELSE phone END AS t FROM mark_requests
), owned AS (
  SELECT (SELECT q.request_id FROM reqs q
          WHERE q.t = m.phone_number
            AND (m.received_at IS NULL OR q.requested_at >= m.received_at)
          ORDER BY q.requested_at, q.request_id LIMIT 1) AS owner
  FROM sms_messages m WHERE m.read_at IS NULL
), counts AS (
  SELECT owner, count(*) AS n FROM owned WHERE owner IS NOT NULL GROUP BY owner
), names AS (
  SELECT phone_number, min(name) AS name FROM contacts GROUP BY phone_number
)
SELECT q.request_id, q.t AS target, CAST(coalesce(c.n, 0) AS BIGINT) AS marked,
       coalesce(n.name, q.phone, '?') AS contact_name,
       'Marked conversation with ' || coalesce(n.name, q.phone, '?') || ' as read.' AS reply
FROM reqs q
LEFT JOIN counts c ON c.owner = q.request_id
LEFT JOIN names n ON n.phone_number = q.phone
