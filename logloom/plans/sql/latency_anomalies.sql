-- uses: requests history
WITH usual AS (
    SELECT route, quantile_disc(duration_us, 0.5) AS usual_us FROM history GROUP BY route HAVING count(*) >= 5
),
baselines AS (
    SELECT route, usual_us, greatest(quantile_disc(abs(duration_us - usual_us), 0.5), 1000) AS spread_us
    FROM history JOIN usual USING (route)
    GROUP BY ALL
)
SELECT source, seq, route, duration_us, usual_us, spread_us, (duration_us - usual_us) / spread_us AS score
FROM requests JOIN baselines USING (route)
WHERE duration_us - usual_us > 6 * spread_us
