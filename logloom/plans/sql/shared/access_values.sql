-- One row per variable of each distinct access line that matches the web servers' template.
WITH RECURSIVE template AS (
    SELECT
        ['remote_addr', 'remote_user', 'time_local', 'scheme', 'host', 'request', 'request_time', 'status',
            'body_bytes_sent', 'http_referer', 'http_x_forwarded_for', 'http_user_agent'] AS names,
        [' - ', ' [', '] ', ' ', ' "', '" ', ' ', ' ', ' "', '" "', '" "', '"'] AS literals
),
-- With quotes and backslashes spelled as bytes, no escape holds a character of any literal.
cuts AS (
    SELECT DISTINCT source, seq, 0 AS place, '' AS raw,
        replace(replace(rtrim(line, chr(13) || chr(10)), '\\', '\x5C'), '\"', '\x22') AS rest
    FROM access_lines
    UNION ALL
    SELECT source, seq, place + 1, rest[:strpos(rest, literals[place + 1]) - 1],
        rest[strpos(rest, literals[place + 1]) + length(literals[place + 1]):]
    FROM cuts, template
    WHERE contains(rest, literals[place + 1])
),
-- A piece is the longest run of bytes that starts a character, another escape, or plain text.
pieces AS (
    SELECT source, seq, names[place] AS name, regexp_extract_all(raw, replace(concat_ws('|',
        '\\x(?i:C[2-9A-F]|D[0-9A-F])~?',
        '\\x(?i:E0)\\x(?i:[AB][0-9A-F])~?',
        '\\x(?i:ED)\\x(?i:[89][0-9A-F])~?',
        '\\x(?i:E[1-9A-CEF])~{0,2}',
        '\\x(?i:F0)\\x(?i:[9AB][0-9A-F])~{0,2}',
        '\\x(?i:F4)\\x(?i:8[0-9A-F])~{0,2}',
        '\\x(?i:F[1-3])~{0,3}',
        '\\x[[:xdigit:]]{2}|\\u[[:xdigit:]]{4}|[^\\]+|\\'), '~', '(?:\\x(?i:[89AB][0-9A-F]))')) AS parts
    FROM cuts, template
    WHERE place > 0
    QUALIFY max(place) OVER (PARTITION BY source, seq) = len(names)
)
SELECT source, seq, name, array_to_string([
    CASE
        WHEN regexp_matches(part, '^\\u(?i:D[89A-F])') THEN chr(65533)
        WHEN part ^@ '\u' THEN chr(('0x' || part[3:])::INT)
        WHEN part ^@ '\x' THEN coalesce(TRY(decode(unhex(replace(part, '\x', '')))), chr(65533))
        ELSE part
    END FOR part IN parts], '') AS value
FROM pieces
