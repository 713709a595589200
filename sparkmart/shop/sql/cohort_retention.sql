WITH visits AS (
    SELECT *, count(DISTINCT user_pseudo_id) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (
        SELECT *, min(session_week) OVER (PARTITION BY user_pseudo_id) AS cohort_week
        FROM shop_sessions
    )
)
SELECT
    cohort_week,
    (session_week - cohort_week) // 7 AS week_number,
    cohort_users,
    count(DISTINCT user_pseudo_id) AS active_users,
    active_users / cohort_users AS retention_rate
FROM visits
GROUP BY 1, 2, 3
