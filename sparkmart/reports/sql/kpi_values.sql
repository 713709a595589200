-- The headline metrics without their captions.
WITH listed AS (
    SELECT
        unnest([1, 2, 3, 4, 5, 6]) AS place,
        unnest([
            'sessions', 'users', 'transactions', 'revenue_usd', 'conversion_rate',
            'avg_order_value_usd'
        ]) AS metric,
        unnest([
            count(*), count(DISTINCT user_pseudo_id), sum(transactions), sum(revenue_usd),
            avg(reached_purchase::INT), sum(revenue_usd) / nullif(sum(transactions), 0)
        ]) AS value
    FROM shop_sessions
    UNION ALL
    SELECT
        unnest([7, 8, 9]),
        unnest(['customers', 'churned_share', 'lapsed_customer_share']),
        unnest([
            count(last_purchase_date), avg(is_churned::INT),
            avg(is_lapsed_purchaser::INT) FILTER (transactions > 0)
        ])
    FROM user_rfm_churn
    UNION ALL
    SELECT
        unnest([11, 12, 13, 15, 16]),
        unnest(['readers', 'impressions', 'clicks', 'disengaged_share', 'passive_share']),
        unnest([
            count(*), sum(impressions), sum(clicks), avg((engagement_status = 'Disengaged')::INT),
            avg((engagement_status = 'Passive')::INT)
        ])
    FROM reader_disengagement
    UNION ALL
    SELECT 14, 'click_through_rate', avg((clicked IS true)::INT) FROM impression_items
    UNION ALL
    SELECT 17, 'drifting_readers', count(DISTINCT user_id)
    FROM topic_drift WHERE direction = 'Drifting away'
)
SELECT
    if(place < 10, 'GA4', 'MIND') AS source,
    place::BIGINT AS sort_order,
    metric,
    value,
    if(metric LIKE '%usd', 'usd', if(metric SIMILAR TO '.*_(rate|share)', 'ratio', 'count')) AS unit
FROM listed
