-- uses: requests
WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, start_time) AS slot FROM requests
),
bad AS (
    SELECT host, slot, slot - to_minutes(10 * row_number() OVER (PARTITION BY host ORDER BY slot)) AS run
    FROM slotted
    GROUP BY host, slot
    HAVING count(*) FILTER (failed) >= 2 AND 5 * count(*) FILTER (failed) >= count(*)
)
SELECT host, min(slot) AS episode_start, max(slot) + INTERVAL 10 MINUTE AS episode_end, count(*) AS requests,
    count(*) FILTER (failed) AS failures, count(DISTINCT client_ip) FILTER (failed) AS clients_hit
FROM slotted JOIN bad USING (host, slot)
GROUP BY host, run
