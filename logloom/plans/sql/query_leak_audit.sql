-- uses: requests
WITH pieces AS (
    SELECT source, seq, place, unnest(string_split(regexp_extract(text, '^[^?#]*\?([^#]*)', 1), '&')) AS piece
    FROM (UNPIVOT requests ON url, http_referer AS referer INTO NAME place VALUE text)
)
SELECT place, split_part(piece, '=', 1) AS parameter, count(DISTINCT (source, seq)) AS requests,
    count(DISTINCT regexp_extract(piece, '(?s)=(.*)', 1)) AS distinct_values,
    count(DISTINCT source) AS sources
FROM pieces
WHERE parameter <> ''
GROUP BY ALL
