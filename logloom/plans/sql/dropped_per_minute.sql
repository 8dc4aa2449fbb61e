-- uses: checked texts
WITH dropped AS (
    SELECT 'rejected' AS cause, source, ts, line FROM checked WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'filtered', source, ts, line FROM texts WHERE is_noise
)
SELECT cause, source, date_trunc('minute', ts) AS minute_start, count(*) AS line_count,
    sum(strlen(line) + 1)::BIGINT AS byte_count
FROM dropped
WHERE ts IS NOT NULL
GROUP BY ALL
