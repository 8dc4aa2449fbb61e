-- uses: texts
SELECT pattern, count(DISTINCT (source, seq)) AS line_count, count(DISTINCT source) AS sources,
    min(ts) AS first_seen, max(ts) AS last_seen, min(message) AS example
FROM texts
GROUP BY pattern
