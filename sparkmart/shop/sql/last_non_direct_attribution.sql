WITH credited AS (
    SELECT *, ifnull(last_value(nullif(channel_group, 'Direct') IGNORE NULLS) OVER (
        PARTITION BY user_pseudo_id ORDER BY session_start_ts, session_key
    ), 'Direct') AS credited_channel
    FROM shop_sessions
)
SELECT
    channel_group, credited_channel,
    count(*) AS sessions,
    sum(transactions)::BIGINT AS transactions,
    sum(revenue_usd) AS revenue_usd
FROM credited
GROUP BY 1, 2
