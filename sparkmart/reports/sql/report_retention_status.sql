WITH everyone(source, population, status) AS (
    SELECT
        'GA4',
        unnest(['Shoppers', 'Customers']),
        unnest([
            if(days_since_last_seen <= 30, 'Active', 'Churned'),
            CASE days_since_last_purchase <= 30
                WHEN true THEN 'Buying recently' WHEN false THEN 'Lapsed'
            END
        ])
    FROM user_rfm_churn
    UNION ALL
    SELECT 'MIND', 'Readers', engagement_status FROM reader_disengagement
)
SELECT *, count(*) AS people, people / sum(people) OVER (PARTITION BY population) AS share
FROM everyone
WHERE status IS NOT NULL
GROUP BY source, population, status
