-- uses: requests
SELECT (3 - bit_count(grouping(day, host, response_code)))::INT AS level, day, host, response_code,
    count(*) AS requests, sum(coalesce(body_bytes_sent, 0)) AS body_bytes,
    count(DISTINCT client_ip) AS client_count
FROM (SELECT *, start_time::DATE AS day FROM requests)
GROUP BY ROLLUP (day, host, response_code)
HAVING count(*) > 0
