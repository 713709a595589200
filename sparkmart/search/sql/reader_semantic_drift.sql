WITH coordinates AS (
    SELECT
        user_id, shown,
        unnest(range(64)) AS axis,
        unnest(vector) / sqrt(list_dot_product(vector, vector)) AS value
    FROM filed_activity JOIN searchable_articles USING (news_id)
    WHERE clicked OR NOT shown
),
means AS (
    SELECT
        user_id,
        count(*) FILTER (NOT shown) AS past_clicks,
        count(*) FILTER (shown) AS current_clicks,
        avg(value) FILTER (NOT shown) AS past,
        avg(value) FILTER (shown) AS present
    FROM coordinates
    GROUP BY user_id, axis
)
SELECT
    user_id, past_clicks, current_clicks,
    sum(past * present) / nullif(sqrt(sum(past * past) * sum(present * present)), 0) AS similarity
FROM means
WHERE least(past_clicks, current_clicks) >= 3
GROUP BY 1, 2, 3
