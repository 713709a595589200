SELECT
    news_id, category, subcategory,
    title || '. ' || ifnull(abstract, '') AS content,
    len(embedding) AS dimensions,
    sqrt(ifnull(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x)), 0)) AS vector_norm
FROM news_articles JOIN article_vectors USING (news_id)
WHERE len(embedding) > 0
