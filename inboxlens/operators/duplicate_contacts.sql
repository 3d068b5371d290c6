-- Numbers saved more than once.
SELECT phone_number, CAST(count(*) AS BIGINT) AS contact_rows, CAST(count(DISTINCT name) AS BIGINT) AS distinct_names,
       min(name) AS chosen_name
FROM contacts GROUP BY phone_number HAVING count(*) >= 2
