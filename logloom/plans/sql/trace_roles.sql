SELECT source, seq, 'site-key' AS destination_key, hostname AS role_name, hostname AS role_instance
FROM trace_lines LEFT JOIN log_sources USING (source)
