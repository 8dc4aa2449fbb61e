-- uses: records
WITH days AS (
    SELECT *, coalesce(start_time, stored_at)::DATE AS day, day >= DATE '2024-02-15' AS stays
    FROM records
)
SELECT day, sum(versions)::BIGINT AS rows_before, count(*) AS records, count(*) FILTER (stays) AS kept,
    count(auth_user) FILTER (stays) AS with_user
FROM days
GROUP BY day
