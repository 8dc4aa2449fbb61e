-- The current version of each record in the request store.
SELECT * REPLACE (make_timestamp(epoch_us(stored_at)) AS stored_at,
        make_timestamp(epoch_us(start_time)) AS start_time),
    count(*) OVER (PARTITION BY source, seq) AS versions
FROM stored_requests
QUALIFY row_number() OVER (PARTITION BY source, seq ORDER BY stored_at DESC) = 1
