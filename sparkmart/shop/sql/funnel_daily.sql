SELECT
    session_date, channel_group, device_category,
    count(*) AS sessions,
    count(*) FILTER (reached_view_item) AS view_item_sessions,
    count(*) FILTER (reached_add_to_cart) AS add_to_cart_sessions,
    count(*) FILTER (reached_checkout) AS checkout_sessions,
    count(*) FILTER (reached_purchase) AS purchase_sessions,
    view_item_sessions / sessions AS view_item_rate,
    add_to_cart_sessions / nullif(view_item_sessions, 0) AS view_to_cart_rate,
    checkout_sessions / nullif(add_to_cart_sessions, 0) AS cart_to_checkout_rate,
    purchase_sessions / nullif(checkout_sessions, 0) AS checkout_to_purchase_rate,
    purchase_sessions / sessions AS session_conversion_rate
FROM shop_sessions
GROUP BY 1, 2, 3
