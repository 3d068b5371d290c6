-- The typed contact book holds every source row unchanged.
SELECT phone_number, name FROM contacts
