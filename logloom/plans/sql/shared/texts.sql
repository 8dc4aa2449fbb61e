-- The free-text lines, with their trimmed and their masked text.
SELECT source, seq, make_timestamp(epoch_us(ts)) AS ts, line,
    rtrim(line, chr(13) || chr(10)) AS message,
    regexp_replace(message, '[A-Za-z0-9]*\d[A-Za-z0-9]*', '#', 'g') AS pattern,
    regexp_matches(message, 'ERROR|FATAL|(?i:timeout)|\[(error|crit)\]') AS is_problem,
    regexp_matches(message, 'health| DEBUG ') AS is_noise
FROM trace_lines
