SELECT
    user_id,
    engagement_status,
    row_number() OVER (
        PARTITION BY user_id ORDER BY recency_rank NULLS FIRST, impression_ts DESC, news_id
    ) AS read_rank,
    news_id,
    impression_ts AS clicked_at,
    if(shown, 'impression_log', 'history') AS source,
    a.category, a.subcategory, a.title, a.abstract
FROM filed_activity
JOIN reader_disengagement USING (user_id)
LEFT JOIN news_articles a USING (news_id)
WHERE (clicked OR NOT shown) AND engagement_status IN ('Disengaged', 'Passive')
QUALIFY read_rank <= 10
