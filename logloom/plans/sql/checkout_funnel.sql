-- uses: visits
WITH paths AS (
    SELECT min(start_time)::DATE AS day, string_agg(
        CASE
            WHEN target ^@ '/item/' THEN 'I'
            WHEN regexp_matches(target, '^/cart([?#]|$)') THEN 'C'
            WHEN regexp_matches(target, '^/checkout([?#]|$)') THEN 'O'
            ELSE ''
        END, '' ORDER BY place) AS steps
    FROM visits
    GROUP BY client_ip, visit
)
SELECT day, count(*) AS sessions, count(*) FILTER (steps LIKE '%I%') AS reached_item,
    count(*) FILTER (steps LIKE '%I%C%') AS reached_cart,
    count(*) FILTER (steps LIKE '%I%C%O%') AS reached_checkout
FROM paths
GROUP BY day
