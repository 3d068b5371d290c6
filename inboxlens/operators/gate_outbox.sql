-- Approved or blocked, per request.
SELECT o.request_id, CASE WHEN (coalesce(o.user_approved, false) AND o.phone_number IS NOT NULL AND o.message IS NOT NULL) THEN 'approved' ELSE 'blocked' END AS decision
FROM outbox o
