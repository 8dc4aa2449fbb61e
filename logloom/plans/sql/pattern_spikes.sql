-- uses: texts
WITH days AS (
    SELECT pattern, ts::DATE AS day, count(DISTINCT (source, seq)) AS line_count
    FROM texts
    WHERE ts IS NOT NULL
    GROUP BY ALL
),
learned AS (
    SELECT *, day - min(day) OVER () AS elapsed,
        sum(line_count) OVER (PARTITION BY pattern ORDER BY day) - line_count AS earlier
    FROM days
)
SELECT pattern, day, line_count, earlier / elapsed AS expected, earlier = 0 AS is_new
FROM learned
WHERE elapsed > 0 AND line_count >= 5 AND line_count * elapsed >= 3 * earlier
