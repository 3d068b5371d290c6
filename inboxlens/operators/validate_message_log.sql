-- Rows breaking each data-quality rule.
SELECT 'null_phone_number' AS issue, CAST(count(*) FILTER (WHERE phone_number IS NULL) AS BIGINT) AS row_count FROM sms_messages
UNION ALL SELECT 'null_received_at', count(*) FILTER (WHERE received_at IS NULL) FROM sms_messages
UNION ALL SELECT 'unknown_direction', count(*) FILTER (WHERE direction IS NULL OR direction NOT IN ('incoming', 'outgoing')) FROM sms_messages
UNION ALL SELECT 'read_before_received', count(*) FILTER (WHERE read_at < received_at) FROM sms_messages
UNION ALL SELECT 'status_mismatch', count(*) FILTER (WHERE (read_at IS NULL AND status = 'read')
                 OR (read_at IS NOT NULL AND status IS DISTINCT FROM 'read')) FROM sms_messages
UNION ALL SELECT 'unknown_message_id', count(*) FILTER (WHERE message_id = 'unknown') FROM sms_messages
UNION ALL SELECT 'blank_message', count(*) FILTER (WHERE message IS NULL
                 OR regexp_full_match(message, '[ \t\n\r]*')) FROM sms_messages
UNION ALL SELECT 'replayed_row', (SELECT count(*) FROM sms_messages)
                 - (SELECT count(*) FROM (SELECT DISTINCT * FROM sms_messages))
