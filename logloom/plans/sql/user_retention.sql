-- uses: requests records
WITH active AS (
    SELECT auth_user, start_time::DATE AS day FROM requests
    UNION
    SELECT auth_user, start_time::DATE FROM records
),
users AS (
    SELECT auth_user, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_users
    FROM active
    WHERE auth_user IS NOT NULL
    GROUP BY auth_user
)
SELECT cohort_day, (day - cohort_day)::INT AS day_offset, count(*) AS active_users, cohort_users,
    count(*) / cohort_users AS retention
FROM active JOIN users USING (auth_user)
WHERE day IS NOT NULL
GROUP BY cohort_day, day, cohort_users
