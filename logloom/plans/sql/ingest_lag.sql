-- uses: checked
WITH lags AS (
    SELECT DISTINCT source, seq, epoch_us(ts) - epoch_us(logged_time) AS lag FROM checked
)
SELECT source, count(*) AS line_count, min(lag) AS min_lag_us,
    list(lag ORDER BY lag)[(line_count + 1) // 2] AS median_lag_us,
    list(lag ORDER BY lag)[(99 * line_count + 99) // 100] AS p99_lag_us,
    max(lag) AS max_lag_us,
    count(*) FILTER (lag > 60000000) AS late_lines,
    count(*) FILTER (lag < 0) AS early_lines
FROM lags
WHERE lag IS NOT NULL
GROUP BY source
