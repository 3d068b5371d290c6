-- Every thread request answered with the thread as it stood at request time.
WITH reqs AS (
  SELECT request_id, requested_at, phone, coalesce(max_rows, 50.0) AS lim,
         CASE WHEN coalesce(max_rows, 50.0) >= 0 AND coalesce(max_rows, 50.0) = floor(coalesce(max_rows, 50.0))
              THEN 'ok' ELSE 'rejected' END AS status
  FROM thread_requests
), seen AS (
  SELECT q.request_id,
         (CASE WHEN m.direction = 'outgoing' THEN '→' ELSE '←' END) || ' [' ||
         strftime(m.received_at, '%m-%d %H:%M') || ']' ||
         (CASE WHEN m.read_at IS NULL OR m.read_at > q.requested_at THEN ' *' ELSE '' END) || ' ' ||
         (CASE WHEN m.message IS NULL OR m.message = '' THEN '(no content)' ELSE m.message END) AS line,
         row_number() OVER (PARTITION BY q.request_id ORDER BY m.received_at DESC, m.message_id DESC,
           m.direction ASC NULLS FIRST, m.message ASC NULLS FIRST, m.read_at ASC NULLS FIRST) AS r,
         q.lim
  FROM reqs q JOIN sms_messages m
    ON m.phone_number = q.phone AND m.received_at <= q.requested_at
  WHERE q.status = 'ok'
), picked AS (
  SELECT request_id, string_agg(line, chr(10) ORDER BY r DESC) AS body, count(*) AS n
  FROM seen WHERE r <= lim GROUP BY request_id
), names AS (
  SELECT phone_number, min(name) AS name FROM contacts GROUP BY phone_number
)
SELECT q.request_id, q.status,
       CASE WHEN q.status = 'ok' THEN CAST(coalesce(p.n, 0) AS BIGINT) END AS shown,
       CASE WHEN q.status <> 'ok' THEN NULL
            WHEN coalesce(p.n, 0) > 0 THEN '# Thread with ' || coalesce(n.name, q.phone, '?') || chr(10) || chr(10)
                 || p.body || chr(10) || chr(10) || '* = unread'
            ELSE 'No messages with ' || coalesce(n.name, q.phone, '?') END AS transcript
FROM reqs q
LEFT JOIN picked p ON p.request_id = q.request_id
LEFT JOIN names n ON n.phone_number = q.phone
