WITH latest AS (
    SELECT DISTINCT ON (user_id) user_id, regexp_extract_all(history, '[^ ]+') AS ids
    FROM news_impressions
    WHERE history IS NOT NULL
    ORDER BY impression_ts DESC, impression_key DESC, history DESC
)
SELECT user_id, unnest(ids) AS news_id, unnest(range(len(ids), 0, -1)) AS recency_rank FROM latest
