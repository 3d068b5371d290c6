-- The mark-read target of every request.
SELECT request_id, phone, CASE WHEN starts_with(phone, '+1') AND length(phone) <= 8 THEN substr(phone, 3) ELSE phone END AS normalized FROM mark_requests
