WITH lines AS (
    SELECT
        *,
        bool_or(event_name = 'purchase') OVER (PARTITION BY item_name, session_key) AS was_bought
    FROM shop_funnel_items
    WHERE item_name NOT IN ('', '(not set)', '<Other>', '(data deleted)')
)
SELECT
    item_name,
    count(DISTINCT session_key) FILTER (event_name = 'view_item') AS view_sessions,
    count(DISTINCT session_key) FILTER (event_name = 'add_to_cart') AS cart_sessions,
    count(DISTINCT session_key) FILTER (event_name = 'begin_checkout') AS checkout_sessions,
    count(DISTINCT session_key) FILTER (event_name = 'purchase') AS purchase_sessions,
    count(DISTINCT session_key) FILTER (event_name = 'add_to_cart' AND NOT was_bought)
        AS abandoned_sessions,
    count(DISTINCT transaction_key) AS transactions,
    ifnull(sum(quantity) FILTER (event_name = 'purchase'), 0)::BIGINT AS units,
    ifnull(sum(item_revenue_usd) FILTER (event_name = 'purchase'), 0) AS revenue_usd,
    cart_sessions / nullif(view_sessions, 0) AS view_to_cart_rate,
    abandoned_sessions / nullif(cart_sessions, 0) AS abandonment_rate
FROM lines
GROUP BY 1
