WITH leaders AS (
    SELECT channel_group AS leader
    FROM shop_sessions
    GROUP BY 1
    ORDER BY round(sum(revenue_usd), 2) DESC, count(*) DESC, 1
    LIMIT 5
)
SELECT
    session_week AS week_start,
    ifnull(leader, 'Other') AS channel,
    count(*) AS sessions,
    count(*) FILTER (reached_purchase) AS converting_sessions,
    sum(transactions)::BIGINT AS transactions,
    sum(revenue_usd) AS revenue_usd,
    converting_sessions / sessions AS conversion_rate
FROM shop_sessions LEFT JOIN leaders ON leader = channel_group
GROUP BY 1, 2
