-- uses: requests
WITH operations AS (
    SELECT operation_name, count(*) AS n, list(duration_us ORDER BY duration_us) AS ranked
    FROM requests
    GROUP BY ALL
)
SELECT operation_name, n AS requests, ranked[(n + 1) // 2] AS p50_us, ranked[(95 * n + 99) // 100] AS p95_us,
    ranked[(99 * n + 99) // 100] AS p99_us, ranked[n] AS max_us
FROM operations
