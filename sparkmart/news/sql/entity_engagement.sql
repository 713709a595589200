WITH lists AS (
    SELECT news_id, json_extract(try_cast(text AS JSON), '$[*]') AS elements
    FROM (SELECT news_id, unnest([title_entities, abstract_entities]) AS text FROM news_articles)
),
mentions AS (
    SELECT DISTINCT news_id, json_extract_string(element, '$.Label') AS entity
    FROM (
        SELECT news_id, unnest(elements) AS element
        FROM lists
        WHERE len(list_filter(elements, lambda e: json_type(e) <> 'OBJECT')) = 0
    )
    WHERE json_type(element, '$.Label') = 'VARCHAR' AND entity <> ''
)
SELECT
    entity,
    count(DISTINCT news_id) AS articles,
    count(user_id) AS times_shown,
    count(*) FILTER (clicked) AS clicks,
    count(DISTINCT user_id) FILTER (clicked) AS readers_clicked,
    clicks / nullif(times_shown, 0) AS click_through_rate
FROM mentions LEFT JOIN impression_items USING (news_id)
GROUP BY 1
