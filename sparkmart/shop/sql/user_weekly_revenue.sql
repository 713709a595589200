WITH weeks AS (
    SELECT
        user_pseudo_id,
        purchase_week AS week_start,
        count(*) AS transactions,
        ifnull(sum(revenue_usd), 0) AS revenue_usd,
        rank() OVER by_week AS active_week_number,
        count(*) OVER (PARTITION BY user_pseudo_id) AS active_weeks,
        lag(purchase_week) OVER by_week AS previous_active_week,
        lag(ifnull(sum(revenue_usd), 0)) OVER by_week AS previous_revenue_usd
    FROM shop_purchases
    GROUP BY user_pseudo_id, purchase_week
    WINDOW by_week AS (PARTITION BY user_pseudo_id ORDER BY purchase_week)
)
SELECT
    *,
    (revenue_usd - previous_revenue_usd) / nullif(previous_revenue_usd, 0) AS revenue_change_pct,
    CASE
        WHEN previous_active_week IS NULL
            THEN if(active_weeks = 1, 'Insufficient history', 'Baseline')
        WHEN revenue_change_pct IS NULL THEN if(revenue_usd > 0, 'Expansion', 'Flat')
        WHEN round(abs(revenue_change_pct), 12) <= 0.1 THEN 'Flat'
        ELSE if(revenue_change_pct > 0, 'Expansion', 'Contraction')
    END AS trend
FROM weeks
