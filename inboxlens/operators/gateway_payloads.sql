-- The gateway body of every approved request.
SELECT o.request_id,
       CAST(json_object('message', o.message, 'phoneNumbers', json_array(o.phone_number)) AS VARCHAR) AS payload
FROM outbox o WHERE (coalesce(o.user_approved, false) AND o.phone_number IS NOT NULL AND o.message IS NOT NULL)
