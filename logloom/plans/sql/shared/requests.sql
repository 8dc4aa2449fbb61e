-- The web servers' accepted requests, each line once.
-- uses: checked
SELECT DISTINCT * EXCLUDE (line, reason),
    array_to_string([if(p SIMILAR TO '\d+', '{id}', p) FOR p IN string_split(operation_name, '/')], '/') AS route
FROM checked
WHERE reason IS NULL
