SELECT
    user_id,
    count(*) AS active_days,
    min(activity_date) AS first_active_date,
    max(activity_date) AS last_active_date,
    sum(COLUMNS(['impressions', 'articles_shown', 'clicks']))::BIGINT,
    sum(clicks) / sum(articles_shown) AS click_through_rate,
    last(clicks ORDER BY activity_date) AS last_day_clicks,
    last(previous_clicks ORDER BY activity_date) AS previous_clicks,
    last(clicks_change_pct ORDER BY activity_date) AS last_clicks_change_pct,
    last(trend ORDER BY activity_date) AS latest_trend
FROM reader_daily_engagement
GROUP BY 1
