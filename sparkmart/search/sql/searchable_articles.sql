-- The articles whose vector has 64 finite values, not all zero.
SELECT news_articles.*, embedding::DOUBLE[] AS vector
FROM news_articles JOIN article_vectors USING (news_id)
WHERE len(embedding) = 64
    AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
