-- The channel of every source and medium that occurs, with or without a session's defaults.
WITH tags(source, medium) AS (
    SELECT event_source, event_medium FROM shop_events_flat
    UNION SELECT first_touch_source, first_touch_medium FROM shop_events_flat
    UNION SELECT ifnull(event_source, '(direct)'), ifnull(event_medium, '(none)')
    FROM shop_events_flat
)
SELECT
    source,
    medium,
    CASE
        WHEN list_has_any([s, m], ['<other>', '(data deleted)']) THEN 'Obfuscated'
        WHEN s = '(direct)' AND ifnull(m, '(none)') IN ('(none)', '(not set)') THEN 'Direct'
        WHEN m = 'organic' THEN 'Organic Search'
        WHEN m IN ('cpc', 'ppc', 'paidsearch') THEN 'Paid Search'
        WHEN m LIKE '%social%'
            OR s IN ('facebook', 'instagram', 'twitter', 't.co', 'linkedin', 'youtube')
            THEN 'Social'
        WHEN m = 'email' THEN 'Email'
        WHEN m = 'affiliate' THEN 'Affiliates'
        WHEN m IN ('display', 'cpm', 'banner') THEN 'Display'
        WHEN m = 'referral' THEN 'Referral'
        ELSE 'Unassigned'
    END AS channel_group
FROM (SELECT *, lower(source) AS s, lower(medium) AS m FROM tags)
