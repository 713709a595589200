SELECT
    request_id, result_rank, news_id, a.category, subcategory, a.title, abstract, distance,
    times_shown, clicks
FROM request_distances
JOIN news_articles a USING (news_id)
JOIN article_engagement USING (news_id)
WHERE result_rank <= 10
