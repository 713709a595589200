-- The flat events of the reporting period, with their items.
WITH flat AS (
    SELECT
        list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value
            AS ga_session_id,
        list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value
            AS ga_session_number,
        list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value
            AS page_location,
        list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value
            AS event_source,
        list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value
            AS event_medium,
        list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value
            AS event_campaign,
        try_strptime(event_date, '%Y%m%d')::DATE AS event_date,
        make_timestamp(event_timestamp) AS event_ts,
        event_timestamp, event_name, user_pseudo_id, user_id,
        device.category AS device_category,
        geo.country AS country,
        traffic_source.source AS first_touch_source,
        traffic_source.medium AS first_touch_medium,
        traffic_source.name AS first_touch_campaign,
        ecommerce.transaction_id AS transaction_id,
        ecommerce.purchase_revenue_in_usd AS purchase_revenue_usd,
        ecommerce.total_item_quantity AS total_item_quantity,
        coalesce(len(items), 0) AS item_count,
        items
    FROM shop_events
    WHERE regexp_full_match(event_date, '[0-9]{8}')
)
SELECT
    concat_ws('-', user_pseudo_id, event_timestamp, event_name, row_number() OVER (
        PARTITION BY user_pseudo_id, event_timestamp, event_name
        ORDER BY
            country NULLS FIRST, device_category NULLS FIRST, event_campaign NULLS FIRST,
            event_date, event_medium NULLS FIRST, event_source NULLS FIRST,
            first_touch_campaign NULLS FIRST, first_touch_medium NULLS FIRST,
            first_touch_source NULLS FIRST, ga_session_id NULLS FIRST,
            ga_session_number NULLS FIRST, item_count, page_location NULLS FIRST,
            purchase_revenue_usd NULLS FIRST, total_item_quantity NULLS FIRST,
            transaction_id NULLS FIRST, user_id NULLS FIRST,
            -- Nulls inside lists sort last here, so each field is preceded by whether it is set.
            list_transform(items, lambda i: (
                i IS NOT NULL,
                i.item_id IS NOT NULL, i.item_id,
                i.item_name IS NOT NULL, i.item_name,
                i.item_category IS NOT NULL, i.item_category,
                i.price_in_usd IS NOT NULL, i.price_in_usd,
                i.quantity IS NOT NULL, i.quantity,
                i.item_revenue_in_usd IS NOT NULL, i.item_revenue_in_usd
            )) NULLS FIRST
    )) AS event_id,
    user_pseudo_id || '.' || ga_session_id AS session_key,
    *
FROM flat
WHERE event_date BETWEEN DATE '2020-11-01' AND DATE '2021-01-31'
