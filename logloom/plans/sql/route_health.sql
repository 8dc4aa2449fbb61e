-- uses: requests
SELECT route, date_trunc('hour', start_time) AS hour_start, count(*) AS requests,
    count(*) FILTER (failed) AS failures, count(*) FILTER (response_code SIMILAR TO '4\d\d') AS client_errors,
    sum(duration_us) / count(*) AS mean_duration_us, max(duration_us) AS max_duration_us,
    count(DISTINCT client_ip) AS client_count
FROM requests
GROUP BY ALL
