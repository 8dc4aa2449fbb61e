-- uses: texts
SELECT source, seq, ts AS trace_time, message, 1::BIGINT AS line_count, 'Information' AS severity
FROM texts
