SELECT
    news_id, category, title,
    count(user_id) AS times_shown,
    count(*) FILTER (clicked) AS clicks,
    clicks / nullif(times_shown, 0) AS click_through_rate
FROM news_articles LEFT JOIN impression_items USING (news_id)
GROUP BY 1, 2, 3
