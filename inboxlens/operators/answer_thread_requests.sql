-- Every thread request answered with the transcript of its exact number.
WITH reqs AS (
  SELECT request_id, requested_at, phone, coalesce(max_rows, 50.0) AS lim,
         CASE WHEN coalesce(max_rows, 50.0) >= 0 AND coalesce(max_rows, 50.0) = floor(coalesce(max_rows, 50.0))
              THEN 'ok' ELSE 'rejected' END AS status
  FROM thread_requests
), ranked AS (
  SELECT phone_number, (CASE WHEN direction = 'outgoing' THEN '→' ELSE '←' END) || ' [' ||
         coalesce(strftime(received_at, '%m-%d %H:%M'), '?') || ']' ||
         (CASE WHEN read_at IS NULL THEN ' *' ELSE '' END) || ' ' ||
         (CASE WHEN message IS NULL OR message = '' THEN '(no content)' ELSE message END) AS line,
         row_number() OVER (PARTITION BY phone_number ORDER BY received_at DESC NULLS FIRST, message_id DESC, direction ASC NULLS FIRST, message ASC NULLS FIRST, read_at ASC NULLS FIRST) AS r
  FROM sms_messages
  WHERE phone_number IN (SELECT phone FROM thread_requests)
), picked AS (
  SELECT q.request_id, string_agg(k.line, chr(10) ORDER BY k.r DESC) AS body, count(*) AS n
  FROM reqs q JOIN ranked k ON k.phone_number = q.phone AND k.r <= q.lim
  WHERE q.status = 'ok'
  GROUP BY q.request_id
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
