-- Each distinct matching access line, with one column per variable.
-- uses: access_values
PIVOT access_values
ON name IN ('remote_addr', 'remote_user', 'time_local', 'scheme', 'host', 'request', 'request_time',
    'status', 'body_bytes_sent', 'http_referer', 'http_x_forwarded_for', 'http_user_agent')
USING first(value)
GROUP BY source, seq
