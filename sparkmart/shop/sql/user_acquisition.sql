SELECT DISTINCT ON (user_pseudo_id)
    user_pseudo_id,
    event_ts AS first_event_ts,
    first_touch_source, first_touch_medium, first_touch_campaign,
    channel_group AS acquisition_channel
FROM shop_events_flat
JOIN tag_channels
    ON first_touch_source IS NOT DISTINCT FROM source
    AND first_touch_medium IS NOT DISTINCT FROM medium
ORDER BY
    event_ts, event_name, first_touch_source NULLS FIRST, first_touch_medium NULLS FIRST,
    first_touch_campaign NULLS FIRST
