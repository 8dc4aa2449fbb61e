-- uses: checked
SELECT source, seq, ts, line
FROM checked
WHERE reason IS DISTINCT FROM 'no_match'
