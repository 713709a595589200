SELECT
    session_key, user_pseudo_id, session_start_ts, session_date, channel_group, campaign, events,
    reached_add_to_cart, reached_checkout, transactions, revenue_usd
FROM shop_sessions
