SELECT
    event_id, session_key, event_date, event_ts, event_timestamp, event_name, user_pseudo_id,
    user_id, ga_session_id, ga_session_number, page_location, event_source, event_medium,
    event_campaign, device_category, country, first_touch_source, first_touch_medium,
    first_touch_campaign, transaction_id, purchase_revenue_usd, total_item_quantity, item_count
FROM numbered_events
