-- The distance of every usable request to every searchable article.
WITH usable AS MATERIALIZED (
    SELECT request_id, embedding::DOUBLE[] AS asked
    FROM search_requests
    WHERE len(embedding) = 64
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)
SELECT
    request_id,
    news_id,
    1 - list_cosine_similarity(asked, vector) AS distance,
    rank() OVER (PARTITION BY request_id ORDER BY distance, news_id) AS result_rank
FROM searchable_articles, usable
