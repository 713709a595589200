WITH checks AS (
    SELECT unnest([
        ('events', 'event_params.source', event_source, event_source IS NOT NULL),
        ('events', 'event_params.medium', event_medium, event_medium IS NOT NULL),
        ('events', 'event_params.campaign', event_campaign, event_campaign IS NOT NULL),
        ('events', 'traffic_source.source', first_touch_source, true),
        ('events', 'traffic_source.medium', first_touch_medium, true),
        ('purchases', 'ecommerce.transaction_id', transaction_id, event_name = 'purchase')
    ]) AS c
    FROM shop_events_flat
    UNION ALL
    SELECT unnest([
        ('items', 'items.item_name', item_name, true),
        ('items', 'items.item_category', item_category, true)
    ])
    FROM shop_funnel_items
)
SELECT
    c[1] AS grain,
    c[2] AS field,
    count(*) AS total_rows,
    count(*) FILTER (ifnull(c[3], '') IN ('', '(not set)', '<Other>', '(data deleted)'))
        AS placeholder_rows,
    count(*) FILTER (c[3] IN ('<Other>', '(data deleted)')) AS obfuscated_rows,
    placeholder_rows / total_rows AS placeholder_share
FROM checks
WHERE c[4]
GROUP BY grain, field
