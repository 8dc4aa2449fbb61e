-- uses: requests texts
WITH lines AS (
    SELECT DISTINCT hostname, source, seq, ts, line FROM texts JOIN log_sources USING (source)
),
failures AS (
    SELECT requests.*, hostname FROM requests LEFT JOIN log_sources USING (source) WHERE failed
)
SELECT failures.source, failures.seq, logged_time, operation_name, count(lines.seq) OVER request AS trace_count,
    lines.source AS nearest_source, lines.seq AS nearest_seq, line AS nearest_line
FROM failures LEFT JOIN lines
    ON failures.hostname = lines.hostname AND abs(epoch_us(lines.ts - logged_time)) <= 5000000
WINDOW request AS (PARTITION BY failures.source, failures.seq)
QUALIFY row_number() OVER (request ORDER BY abs(epoch_us(lines.ts - logged_time)), lines.source, lines.seq) = 1
