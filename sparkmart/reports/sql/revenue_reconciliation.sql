WITH entries(stage, orders, revenue_usd) AS (
    SELECT attribution_model, conversions, revenue_usd FROM channel_attribution
    UNION ALL SELECT 'purchase_events', 1, purchase_revenue_usd
    FROM shop_events_flat WHERE event_name = 'purchase'
    UNION ALL SELECT 'purchases', 1, revenue_usd FROM shop_purchases
    UNION ALL SELECT 'opportunities', 1, amount FROM crm_opportunities
    UNION ALL SELECT 'weekly', transactions, revenue_usd FROM user_weekly_revenue
    UNION ALL SELECT 'rfm', transactions, revenue_usd FROM user_rfm_churn
    UNION ALL SELECT 'sessions', transactions, revenue_usd FROM shop_sessions
    UNION ALL SELECT 'report', transactions, revenue_usd FROM report_weekly_channels
)
SELECT stage, ifnull(sum(orders), 0) AS orders, ifnull(sum(revenue_usd), 0) AS revenue_usd
FROM unnest([
    'purchase_events', 'purchases', 'opportunities', 'weekly', 'rfm', 'sessions', 'report',
    'first_touch', 'last_touch', 'linear'
]) stages(stage)
LEFT JOIN entries USING (stage)
GROUP BY 1
