WITH days AS (
    SELECT
        user_id,
        impression_date AS activity_date,
        count(DISTINCT impression_key) AS impressions,
        count(*) AS articles_shown,
        count(*) FILTER (clicked) AS clicks,
        clicks / articles_shown AS click_through_rate,
        count(DISTINCT category) FILTER (clicked) AS clicked_categories,
        rank() OVER by_day AS active_day_number,
        count(*) OVER (PARTITION BY user_id) AS active_days,
        lag(impression_date) OVER by_day AS previous_active_date,
        lag(count(*) FILTER (clicked)) OVER by_day AS previous_clicks
    FROM impression_items LEFT JOIN news_articles USING (news_id)
    GROUP BY user_id, impression_date
    WINDOW by_day AS (PARTITION BY user_id ORDER BY impression_date)
)
SELECT
    *,
    (clicks - previous_clicks) / nullif(previous_clicks, 0) AS clicks_change_pct,
    CASE
        WHEN previous_clicks IS NULL THEN if(active_days = 1, 'Insufficient history', 'Baseline')
        WHEN 10 * clicks > 11 * previous_clicks THEN 'Engagement expansion'
        WHEN 10 * clicks < 9 * previous_clicks THEN 'Engagement contraction'
        ELSE 'Flat'
    END AS trend
FROM days
