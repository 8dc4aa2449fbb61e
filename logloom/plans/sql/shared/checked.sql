-- Every row of access_lines as a request, with the reason for which a strict check rejects it.
-- uses: access_columns
WITH parts AS (
    SELECT *,
        CASE WHEN len(string_split(request, ' ')) = 3 THEN string_split(request, ' ') END AS tokens,
        tokens[2] AS target,
        regexp_extract(target, '^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(\?[^#]*)?#?(.*)',
            ['scheme', 'authority', 'path', 'query', 'fragment']) AS u,
        '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number,
        regexp_extract(request_time, '^([+-]?)(\d*)\.?(\d*)[eE]?(.*)',
            ['sign', 'whole', 'fraction', 'exponent']) AS seconds
    FROM access_columns
),
typed AS (
    SELECT source, seq, host, target, status AS response_code, remote_addr AS client_ip,
        tokens[1] AS method,
        nullif(nullif(remote_user, '-'), '') AS auth_user,
        nullif(http_referer, '-') AS http_referer,
        nullif(http_user_agent, '-') AS http_user_agent,
        CASE WHEN body_bytes_sent SIMILAR TO number AND isfinite(TRY_CAST(body_bytes_sent AS DOUBLE))
            THEN body_bytes_sent::DOUBLE END AS body_bytes_sent,
        length(seconds.whole) + coalesce(TRY_CAST(seconds.exponent AS DOUBLE), 0) + 6 AS micro_digits,
        CASE WHEN request_time SIMILAR TO number THEN TRY_CAST(seconds.sign || '0'
            || rpad(seconds.whole || seconds.fraction, least(greatest(micro_digits, 0), 999)::INT, '0')
            AS DECIMAL(15, 0))::BIGINT END AS duration_us,
        CASE WHEN time_local SIMILAR TO '\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3]):\d\d:\d\d [+-]\d{4}'
            THEN make_timestamp(epoch_us(try_strptime(time_local, '%d/%b/%Y:%H:%M:%S %z'))) END AS logged_time,
        coalesce(nullif(lower(u.scheme), ''), scheme) AS url_scheme,
        coalesce(nullif(u.authority, ''), host) AS authority,
        u.path <> '' AND NOT u.path ^@ '/' AS rootless,
        CASE WHEN NOT (regexp_matches(target, '[\x00-\x1F\x7F]')
                OR contains(regexp_replace(concat_ws('/', u.authority, u.path, u.fragment),
                    '%[[:xdigit:]]{2}', '', 'g'), '%')
                OR regexp_matches(u.authority, ':\d*[^:@\]0-9][^:@\]]*$')
                OR u.scheme = '' AND regexp_matches(target, '^[^/?#]*:'))
            THEN if(url_scheme = '', '', url_scheme || ':')
                || if(url_scheme || authority = '' OR u.scheme <> '' AND rootless, '',
                    '//' || authority || if(authority <> '' AND rootless, '/', ''))
                || u.path END AS location,
        if(u.fragment = '', '', '#' || u.fragment) AS fragment,
        location || u.query || fragment AS url,
        location || if(u.query = '?', '?', '') || fragment AS url_no_query
    FROM parts
)
SELECT source, seq, line, make_timestamp(epoch_us(ts)) AS ts, typed.* EXCLUDE (source, seq),
    method || ' ' || url_no_query AS operation_name,
    logged_time - to_seconds(coalesce(duration_us, 0) // 1000000) AS start_time,
    response_code SIMILAR TO '5\d\d' AS failed,
    CASE
        WHEN typed.seq IS NULL THEN 'no_match'
        WHEN url IS NULL THEN 'name'
        WHEN logged_time IS NULL THEN 'timestamp'
        WHEN duration_us IS NULL THEN 'duration'
    END AS reason
FROM access_lines LEFT JOIN typed USING (source, seq)
