-- uses: requests history
WITH old AS (SELECT route, list(duration_us ORDER BY duration_us) AS ranked FROM history GROUP BY route),
new AS (SELECT route, list(duration_us ORDER BY duration_us) AS ranked FROM requests GROUP BY route),
pairs AS (
    SELECT route, sum(sign(requests.duration_us - history.duration_us) + 1) / 2 / count(*) AS slower_share
    FROM requests JOIN history USING (route)
    GROUP BY route
)
SELECT route, len(old.ranked) AS old_count, len(new.ranked) AS new_count,
    old.ranked[(old_count + 1) // 2] AS old_median_us, new.ranked[(new_count + 1) // 2] AS new_median_us,
    slower_share
FROM old JOIN new USING (route) JOIN pairs USING (route)
