WITH catalogue AS (
    SELECT
        count(*) AS news_articles,
        count(*) - count(abstract) AS news_missing_abstract,
        count(*) - count(category) AS news_missing_category
    FROM news_articles
),
page_loads AS (
    SELECT
        count(*) AS impressions,
        count(DISTINCT user_id) AS readers,
        count(*) - count(history) AS impressions_without_history,
        min(impression_ts) AS data_start_ts,
        max(impression_ts) AS data_end_ts
    FROM news_impressions
),
uses AS (
    SELECT
        count(*) FILTER (shown) AS articles_shown,
        count(*) FILTER (clicked) AS clicks,
        articles_shown - count(clicked) AS shown_without_click_label,
        count(*) FILTER (shown AND title IS NULL) AS shown_missing_from_news,
        count(recency_rank) AS history_clicks,
        count(recency_rank) FILTER (title IS NULL) AS history_missing_from_news
    FROM filed_activity
)
SELECT
    *,
    clicks / nullif(articles_shown, 0) AS overall_click_through_rate,
    news_missing_abstract / nullif(news_articles, 0) AS share_news_missing_abstract,
    shown_missing_from_news / nullif(articles_shown, 0) AS share_shown_missing_from_news
FROM catalogue POSITIONAL JOIN page_loads POSITIONAL JOIN uses
