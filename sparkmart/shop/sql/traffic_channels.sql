SELECT
    event_source, event_medium, event_campaign,
    if(event_campaign IN ('<Other>', '(data deleted)'), '(obfuscated)',
       ifnull(nullif(event_campaign, ''), '(not set)')) AS campaign,
    channel_group,
    count(*) AS events
FROM shop_events_flat
JOIN tag_channels
    ON event_source IS NOT DISTINCT FROM source AND event_medium IS NOT DISTINCT FROM medium
GROUP BY ALL
