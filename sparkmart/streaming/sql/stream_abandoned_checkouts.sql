SELECT user_pseudo_id, event_ts AS checkout_ts, max(item_count) AS item_count
FROM shop_events_flat c
WHERE event_name = 'begin_checkout' AND NOT EXISTS (
    SELECT 1
    FROM shop_events_flat p
    WHERE p.event_name = 'purchase'
        AND p.user_pseudo_id = c.user_pseudo_id
        AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 30 MINUTE
)
GROUP BY 1, 2
