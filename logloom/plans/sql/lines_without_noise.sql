-- uses: texts
SELECT source, seq, ts, line
FROM texts
WHERE NOT is_noise
