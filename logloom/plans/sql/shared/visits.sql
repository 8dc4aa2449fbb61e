-- The requests, each with its place among its client's and the number of its session.
-- uses: requests
WITH ordered AS (
    SELECT *, row_number() OVER client AS place,
        start_time - lag(start_time) OVER client > INTERVAL 30 MINUTE AS opens
    FROM requests
    WINDOW client AS (PARTITION BY client_ip ORDER BY start_time, source, seq)
)
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_ip ORDER BY place) AS visit
FROM ordered
