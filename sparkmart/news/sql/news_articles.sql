WITH preferred AS (
    SELECT DISTINCT ON (news_id) *
    FROM raw_news
    WHERE news_id <> ''
    ORDER BY
        split DESC, category, subcategory, title, abstract, url, title_entities, abstract_entities
)
SELECT
    news_id,
    nullif(COLUMNS(['category', 'subcategory']), ''),
    title,
    nullif(COLUMNS(['abstract', 'url', 'title_entities', 'abstract_entities']), '')
FROM preferred
