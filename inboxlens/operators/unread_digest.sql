-- The unread feed (first 30) rendered as runs of one sender label.
WITH feed AS (
  SELECT coalesce(book.name, said.phone_number, '?') AS label, said.message, said.received_at,
         row_number() OVER (ORDER BY said.received_at DESC NULLS FIRST, said.message_id DESC,
           coalesce(book.name, said.phone_number) ASC NULLS FIRST, said.message ASC NULLS FIRST) AS pos
  FROM sms_messages AS said LEFT JOIN contacts AS book USING (phone_number)
  WHERE said.direction = 'incoming' AND said.read_at IS NULL AND NOT EXISTS (
    SELECT 1 FROM sms_messages AS reply
    WHERE reply.phone_number = said.phone_number AND reply.direction = 'outgoing'
      AND reply.received_at >= coalesce(said.received_at, reply.received_at))
  QUALIFY pos <= 30
), prevs AS (
  SELECT *, lag(label) OVER (ORDER BY pos) AS prev FROM feed
), runs AS (
  SELECT *, sum(CASE WHEN prev IS DISTINCT FROM label THEN 1 ELSE 0 END)
           OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_no
  FROM prevs
), body AS (
  SELECT pos, 0 AS sub, run_no, '' AS line FROM runs
  WHERE prev IS DISTINCT FROM label AND prev IS NOT NULL AND prev <> ''
  UNION ALL
  SELECT pos, 1, run_no, '**' || label || '**' FROM runs WHERE prev IS DISTINCT FROM label
  UNION ALL
  SELECT pos, 2, run_no, '  [' || coalesce(strftime(received_at, '%m-%d %H:%M'), '?') || '] '
         || CASE WHEN message IS NULL OR message = '' THEN '(no content)' ELSE message END FROM runs
)
SELECT CAST(1 AS BIGINT) AS line_no, CAST(NULL AS BIGINT) AS run_no,
       CASE WHEN (SELECT count(*) FROM feed) > 0 THEN '# Unread Messages' ELSE 'No unread messages.' END AS line
UNION ALL
SELECT CAST(2 AS BIGINT), CAST(NULL AS BIGINT), '' WHERE (SELECT count(*) FROM feed) > 0
UNION ALL
SELECT CAST(2 + row_number() OVER (ORDER BY pos, sub) AS BIGINT), CAST(run_no AS BIGINT), line FROM body
