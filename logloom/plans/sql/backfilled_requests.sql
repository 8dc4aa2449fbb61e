-- uses: checked
WITH days AS (
    SELECT *, coalesce(ts::DATE::VARCHAR, 'undated') AS load_day,
        load_day IN ('2024-02-28', '2024-02-29') AS reloaded
    FROM checked
)
SELECT load_day, source, seq, start_time, if(reloaded, url_no_query, url) AS url, duration_us, response_code
FROM days
WHERE reason IS NULL OR reloaded AND reason <> 'no_match'
