-- uses: checked
SELECT source, seq, ts, line, reason
FROM checked
WHERE reason IS NOT NULL
