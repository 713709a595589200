WITH everyone(source, population, measure, trend_label) AS (
    SELECT 'GA4', 'Customers', 'Revenue, week over week', latest_trend FROM user_revenue_trend
    UNION ALL
    SELECT 'MIND', 'Readers', 'Clicks, day over day', latest_trend FROM reader_engagement_trend
)
SELECT
    source, population, measure,
    replace(replace(trend_label, 'Engagement e', 'E'), 'Engagement c', 'C') AS trend,
    trend_label,
    count(*) AS people,
    ifnull(list_position(['Expansion', 'Flat', 'Contraction'], trend), 4)::BIGINT AS trend_order,
    people / sum(people) OVER (PARTITION BY source) AS share
FROM everyone
GROUP BY 1, 2, 3, 4, 5
