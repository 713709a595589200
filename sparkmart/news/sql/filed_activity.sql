-- Every article shown and every earlier click, with its category and subcategory.
SELECT
    activity.*,
    ifnull(category, '(unknown)') AS category,
    ifnull(subcategory, '(unknown)') AS subcategory,
    title
FROM (
    SELECT *, true AS shown FROM impression_items
    UNION ALL BY NAME
    SELECT *, false AS shown FROM reader_history
) activity
LEFT JOIN news_articles USING (news_id)
