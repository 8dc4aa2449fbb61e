-- uses: checked
SELECT source, seq, start_time, method, url, operation_name, duration_us, response_code, auth_user,
    client_ip, body_bytes_sent, http_referer, http_user_agent
FROM checked
WHERE reason IS NULL
