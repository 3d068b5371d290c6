-- One display name per number of the log.
SELECT l.phone_number,
       coalesce((SELECT min(c.name) FROM contacts c WHERE c.phone_number = l.phone_number),
                l.phone_number) AS contact_name
FROM (SELECT DISTINCT phone_number FROM sms_messages WHERE phone_number IS NOT NULL) l
