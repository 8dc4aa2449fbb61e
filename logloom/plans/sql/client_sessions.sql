-- uses: visits
SELECT client_ip, min(start_time) AS session_start, max(start_time) AS session_end, count(*) AS requests,
    count(*) FILTER (failed) AS failures, arg_min(operation_name, place) AS entry_operation,
    arg_max(operation_name, place) AS exit_operation
FROM visits
GROUP BY client_ip, visit
