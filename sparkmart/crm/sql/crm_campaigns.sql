SELECT
    channel_group || '|' || campaign AS campaign_key,
    left(channel_group || ' - ' || campaign, 80) AS name,
    ifnull(MAP {
        'Email': 'Email', 'Paid Search': 'Advertisement', 'Display': 'Banner Ads',
        'Referral': 'Referral Program', 'Affiliates': 'Partners'
    }[channel_group], 'Other') AS campaign_type,
    'Completed' AS status,
    false AS is_active,
    min(session_date) AS start_date,
    max(session_date) AS end_date,
    channel_group, campaign,
    count(*) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    sum(transactions)::BIGINT AS transactions,
    round(sum(revenue_usd), 2) AS revenue_usd,
    round(100 * (count(*) FILTER (reached_purchase) / sessions), 2) AS conversion_rate_pct
FROM shop_sessions
GROUP BY channel_group, campaign
