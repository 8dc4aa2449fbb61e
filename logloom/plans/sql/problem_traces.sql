-- uses: texts
SELECT source, seq, ts AS trace_time, message, 1::BIGINT AS line_count, 'Error' AS severity
FROM texts
WHERE is_problem
