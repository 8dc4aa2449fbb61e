-- uses: requests
WITH loads AS (
    SELECT client_ip, start_time,
        count(*) OVER (PARTITION BY client_ip ORDER BY epoch_us(start_time) RANGE 59999999 PRECEDING) AS n
    FROM requests
)
SELECT client_ip, count(*) AS requests, max(n) AS peak_load,
    first(start_time ORDER BY n DESC, start_time) AS peak_at, count(*) FILTER (n > 10) AS over_limit
FROM loads
GROUP BY client_ip
HAVING over_limit > 0
