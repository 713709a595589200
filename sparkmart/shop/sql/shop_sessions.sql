WITH cleaned AS (
    SELECT
        * EXCLUDE (device_category, country, event_campaign),
        device_category AS raw_device, country AS raw_country, event_campaign AS raw_campaign,
        regexp_replace(
            ifnull(
                nullif(COLUMNS(['device_category', 'country', 'event_campaign']), ''), '(not set)'
            ),
            '^(<Other>|\(data deleted\))$', '(obfuscated)'
        )
    FROM shop_events_flat
    WHERE session_key IS NOT NULL
),
grouped AS (
    SELECT
        session_key, user_pseudo_id, ga_session_id,
        max(ga_session_number) AS session_number,
        list(event_name) AS names,
        first(cleaned ORDER BY
            event_ts, event_name, event_date, raw_device NULLS FIRST, raw_country NULLS FIRST
        ) AS opening,
        first(cleaned ORDER BY
            event_ts, event_name,
            event_source NULLS FIRST, event_medium NULLS FIRST, raw_campaign NULLS FIRST
        ) FILTER (coalesce(event_source, event_medium) IS NOT NULL) AS tag
    FROM cleaned
    GROUP BY session_key, user_pseudo_id, ga_session_id
),
earned AS (SELECT session_key, list(revenue_usd) AS amounts FROM shop_purchases GROUP BY ALL)
SELECT
    session_key, user_pseudo_id, ga_session_id, session_number,
    session_number = 1 AS is_new_user,
    opening.event_ts AS session_start_ts,
    opening.event_date AS session_date,
    date_trunc('week', opening.event_date)::DATE AS session_week,
    opening.device_category, opening.country, source, medium,
    ifnull(tag.event_campaign, '(not set)') AS campaign,
    len(names) AS events,
    len(list_filter(names, lambda name: name = 'page_view')) AS page_views,
    list_contains(names, 'view_item') AS reached_view_item,
    list_contains(names, 'add_to_cart') AS reached_add_to_cart,
    list_contains(names, 'begin_checkout') AS reached_checkout,
    amounts IS NOT NULL AS reached_purchase,
    ifnull(len(amounts), 0) AS transactions,
    ifnull(list_sum(amounts), 0) AS revenue_usd,
    channel_group
FROM grouped
LEFT JOIN earned USING (session_key)
JOIN tag_channels
    ON source = ifnull(tag.event_source, '(direct)') AND medium = ifnull(tag.event_medium, '(none)')
