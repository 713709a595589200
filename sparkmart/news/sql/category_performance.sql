SELECT
    category, subcategory,
    count(DISTINCT news_id) FILTER (shown) AS articles_shown_distinct,
    count(*) FILTER (shown) AS times_shown,
    count(*) FILTER (clicked) AS clicks,
    clicks / nullif(times_shown, 0) AS click_through_rate,
    count(DISTINCT user_id) FILTER (shown) AS readers_shown,
    count(DISTINCT user_id) FILTER (clicked) AS readers_clicked,
    count(recency_rank) AS history_clicks
FROM filed_activity
GROUP BY 1, 2
