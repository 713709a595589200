SELECT DISTINCT ON (transaction_key)
    if(transaction_id NOT IN ('', '(not set)', '<Other>', '(data deleted)'),
       transaction_id, event_id) AS transaction_key,
    event_id, user_pseudo_id, session_key,
    event_ts AS purchase_ts,
    event_date AS purchase_date,
    date_trunc('week', event_date)::DATE AS purchase_week,
    purchase_revenue_usd AS revenue_usd,
    total_item_quantity
FROM shop_events_flat
WHERE event_name = 'purchase'
ORDER BY event_ts, event_id
