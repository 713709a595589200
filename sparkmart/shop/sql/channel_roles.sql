WITH visits AS (SELECT channel_group, count(*) AS n FROM shop_sessions GROUP BY 1)
SELECT
    channel_group,
    ifnull(max(n), 0) AS sessions,
    ifnull(max(revenue_usd) FILTER (attribution_model = 'first_touch'), 0)
        AS first_touch_revenue_usd,
    ifnull(max(revenue_usd) FILTER (attribution_model = 'last_touch'), 0) AS last_touch_revenue_usd,
    ifnull(max(revenue_usd) FILTER (attribution_model = 'linear'), 0) AS linear_revenue_usd,
    first_touch_revenue_usd / nullif(last_touch_revenue_usd, 0) AS first_to_last_ratio,
    CASE sign(round(first_touch_revenue_usd, 2) - round(last_touch_revenue_usd, 2))
        WHEN 1 THEN 'Introducer' WHEN -1 THEN 'Closer' ELSE 'Balanced'
    END AS channel_role
FROM visits FULL JOIN channel_attribution USING (channel_group)
GROUP BY 1
