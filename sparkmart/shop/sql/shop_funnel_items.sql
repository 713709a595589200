WITH lines AS (SELECT *, unnest(items) AS line FROM numbered_events),
order_keys AS (SELECT event_id, transaction_key FROM shop_purchases)
SELECT
    event_id, event_name, event_date, event_ts, user_pseudo_id, session_key, transaction_key,
    line.item_id, line.item_name, line.item_category, line.price_in_usd AS price_usd, line.quantity,
    ifnull(line.item_revenue_in_usd, line.price_in_usd * line.quantity) AS item_revenue_usd
FROM lines LEFT JOIN order_keys USING (event_id)
WHERE transaction_key IS NOT NULL OR event_name IN ('view_item', 'add_to_cart', 'begin_checkout')
