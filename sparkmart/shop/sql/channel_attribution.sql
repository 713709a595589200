-- Each model names a list of channels for an order, which share it equally.
WITH named AS (
    SELECT
        o.revenue_usd,
        unnest(['first_touch', 'last_touch', 'linear']) AS attribution_model,
        unnest([
            [any_value(acquisition_channel)],
            list(channel_group) FILTER (s.session_key = o.session_key),
            list(channel_group) FILTER (session_start_ts <= purchase_ts)
        ]) AS channels
    FROM shop_purchases o
    JOIN user_acquisition USING (user_pseudo_id)
    JOIN shop_sessions s USING (user_pseudo_id)
    WHERE o.session_key IS NOT NULL
    GROUP BY transaction_key, o.revenue_usd
)
SELECT
    attribution_model,
    channel_group,
    sum(1 / len(channels)) AS conversions,
    sum(revenue_usd / len(channels)) AS revenue_usd
FROM (SELECT *, unnest(channels) AS channel_group FROM named)
GROUP BY 1, 2
