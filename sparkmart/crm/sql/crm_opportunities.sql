SELECT
    transaction_key,
    'ga4-online-store' AS account_key,
    o.user_pseudo_id AS contact_key,
    channel_group || '|' || campaign AS campaign_key,
    left('GA4 order ' || transaction_key, 120) AS name,
    'Closed Won' AS stage_name,
    purchase_date AS close_date,
    ifnull(round(o.revenue_usd, 2), 0) AS amount,
    acquisition_channel AS first_touch_channel,
    channel_group AS last_touch_channel,
    total_item_quantity AS item_quantity
FROM shop_purchases o
JOIN user_acquisition USING (user_pseudo_id)
LEFT JOIN shop_sessions USING (session_key)
