-- uses: texts
WITH RECURSIVE successors AS MATERIALIZED (
    SELECT DISTINCT texts.source, texts.ts AS batch_start, later.ts AS next_start
    FROM texts ASOF JOIN texts AS later
        ON texts.source = later.source AND texts.ts + INTERVAL 10 SECOND <= later.ts
),
starts AS (
    SELECT source, min(ts) AS batch_start FROM texts GROUP BY source
    UNION ALL
    SELECT source, next_start FROM starts JOIN successors USING (source, batch_start)
)
SELECT starts.source, batch_start, string_agg(line || chr(10), '' ORDER BY ts, seq) AS message,
    count(*) AS line_count, 'Information' AS severity
FROM texts ASOF JOIN starts ON texts.source = starts.source AND ts >= batch_start
GROUP BY starts.source, batch_start
