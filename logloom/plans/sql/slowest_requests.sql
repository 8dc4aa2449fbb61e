-- uses: requests
SELECT host, start_time::DATE AS day,
    row_number() OVER (PARTITION BY host, day ORDER BY duration_us DESC, source, seq)::INT AS place,
    source, seq, start_time, url, duration_us, response_code
FROM requests
QUALIFY place <= 10
