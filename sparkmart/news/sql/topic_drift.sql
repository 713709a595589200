WITH mixes AS (
    SELECT
        user_id, category,
        count(recency_rank) AS past_clicks,
        count(clicked) AS current_clicks,
        (sum(past_clicks) OVER reader)::BIGINT AS user_past_clicks,
        (sum(current_clicks) OVER reader)::BIGINT AS user_current_clicks,
        past_clicks / user_past_clicks AS past_share,
        current_clicks / user_current_clicks AS current_share,
        current_share - past_share AS share_change
    FROM filed_activity
    WHERE clicked OR NOT shown
    GROUP BY 1, 2
    WINDOW reader AS (PARTITION BY user_id)
)
SELECT
    *,
    sum(greatest(share_change, 0)) OVER (PARTITION BY user_id) AS drift_score,
    if(abs(share_change) < 0.2, 'Stable', if(share_change < 0, 'Drifting away', 'Growing interest'))
        AS direction
FROM mixes
WHERE least(user_past_clicks, user_current_clicks) >= 3
