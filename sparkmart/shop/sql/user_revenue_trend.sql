WITH lifetime AS (
    SELECT
        user_pseudo_id,
        count(DISTINCT purchase_week) AS active_weeks,
        min(purchase_week) AS first_purchase_week,
        max(purchase_week) AS last_purchase_week,
        count(*) AS transactions,
        ifnull(sum(revenue_usd), 0) AS revenue_usd
    FROM shop_purchases
    GROUP BY 1
)
SELECT
    l.*,
    w.revenue_usd AS last_week_revenue_usd,
    w.previous_revenue_usd,
    w.revenue_change_pct AS last_revenue_change_pct,
    w.trend AS latest_trend
FROM lifetime l
JOIN user_weekly_revenue w
    ON w.user_pseudo_id = l.user_pseudo_id AND week_start = last_purchase_week
