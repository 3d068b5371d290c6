-- Length statistics in code points per direction value.
SELECT direction, CAST(count(*) AS BIGINT) AS row_count, CAST(count(message) AS BIGINT) AS with_text,
       CAST(count(*) FILTER (WHERE length(message) = 0) AS BIGINT) AS empty,
       CAST(min(length(message)) AS BIGINT) AS min_len, CAST(max(length(message)) AS BIGINT) AS max_len,
       avg(length(message)) AS mean_len,
       CAST(count(*) FILTER (WHERE length(message) > 160) AS BIGINT) AS over_160
FROM sms_messages GROUP BY direction
