-- uses: texts
WITH numbered AS (
    SELECT *, count(*) FILTER (message[1] NOT IN ('', ' ', chr(9)))
        OVER (PARTITION BY source ORDER BY seq) AS entry
    FROM (SELECT DISTINCT * FROM texts)
)
SELECT source, min(seq) AS first_seq, first(ts ORDER BY seq) AS entry_time, count(*) AS line_count,
    string_agg(message, chr(10) ORDER BY seq) AS message
FROM numbered
GROUP BY source, entry
