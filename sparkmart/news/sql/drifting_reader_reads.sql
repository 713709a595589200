WITH gains AS (
    SELECT user_id, first(category ORDER BY share_change DESC, category) AS gaining_category
    FROM topic_drift
    GROUP BY 1
)
SELECT DISTINCT ON (user_id, category)
    user_id, category, share_change,
    news_id AS last_news_id,
    title AS last_title,
    gaining_category, engagement_status
FROM topic_drift
JOIN filed_activity USING (user_id, category)
JOIN gains USING (user_id)
JOIN reader_disengagement USING (user_id)
WHERE direction = 'Drifting away' AND NOT shown
ORDER BY recency_rank
