-- uses: texts
SELECT source, seq, message AS trimmed
FROM texts
