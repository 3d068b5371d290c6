-- Latest outgoing time per non-null number with an outgoing row.
SELECT phone_number, max(received_at) AS last_sent_at
FROM sms_messages
WHERE direction = 'outgoing' AND phone_number IS NOT NULL
GROUP BY phone_number
