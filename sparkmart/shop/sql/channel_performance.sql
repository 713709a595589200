SELECT
    channel_group, source, medium, campaign,
    count(*) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    count(*) FILTER (is_new_user) AS new_user_sessions,
    count(*) FILTER (reached_purchase) AS converting_sessions,
    sum(transactions)::BIGINT AS transactions,
    sum(revenue_usd) AS revenue_usd,
    converting_sessions / sessions AS conversion_rate,
    sum(revenue_usd) / nullif(sum(transactions), 0) AS avg_order_value_usd,
    avg(revenue_usd) AS revenue_per_session_usd
FROM shop_sessions
GROUP BY 1, 2, 3, 4
