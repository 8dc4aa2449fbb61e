-- uses: checked
WITH lines AS (
    SELECT source, seq, ts, reason, count(*) AS copies,
        max(ts) OVER (PARTITION BY source ORDER BY seq) AS latest
    FROM checked
    GROUP BY source, seq, ts, reason
)
SELECT source, sum(copies)::BIGINT AS rows_read, rows_read - count(*) AS repeats,
    count(*) - count(reason) AS accepted,
    count(*) FILTER (reason = 'no_match') AS no_match,
    count(*) FILTER (reason = 'name') AS bad_name,
    count(*) FILTER (reason = 'timestamp') AS bad_timestamp,
    count(*) FILTER (reason = 'duration') AS bad_duration,
    count(reason) / count(*) AS reject_rate,
    count(*) - count(ts) AS untimed,
    count(*) FILTER (ts < latest) AS out_of_order
FROM lines
GROUP BY source
