-- Every shopper's scores, flags and segment as of the last two month ends.
WITH seen AS (
    SELECT *
    FROM (SELECT *, unnest([DATE '2020-12-31', DATE '2021-01-31']) AS as_of FROM shop_events_flat)
    WHERE event_date <= as_of
),
marked AS (
    SELECT *, event_name = 'purchase' AND 1 = row_number() OVER (
        PARTITION BY
            as_of, event_name,
            if(transaction_id NOT IN ('', '(not set)', '<Other>', '(data deleted)'),
               transaction_id, event_id)
        ORDER BY event_ts, event_id
    ) AS is_order
    FROM seen
),
shoppers AS (
    SELECT
        as_of, user_pseudo_id,
        min(event_date) AS first_seen_date,
        max(event_date) AS last_seen_date,
        count(DISTINCT session_key) AS sessions,
        max(event_date) FILTER (is_order) AS last_purchase_date,
        count(*) FILTER (is_order) AS transactions,
        ifnull(sum(purchase_revenue_usd) FILTER (is_order), 0) AS revenue_usd,
        as_of - last_seen_date AS days_since_last_seen,
        as_of - last_purchase_date AS days_since_last_purchase
    FROM marked
    GROUP BY 1, 2
),
scores AS (
    SELECT
        as_of, user_pseudo_id,
        ntile(5) OVER (PARTITION BY as_of ORDER BY last_purchase_date, user_pseudo_id) AS r,
        ntile(5) OVER (PARTITION BY as_of ORDER BY transactions, user_pseudo_id) AS f,
        ntile(5) OVER (PARTITION BY as_of ORDER BY round(revenue_usd, 2), user_pseudo_id) AS m
    FROM shoppers
    WHERE transactions > 0
)
SELECT
    shoppers.*,
    r AS recency_score, f AS frequency_score, m AS monetary_score,
    days_since_last_seen > 30 AS is_churned,
    ifnull(days_since_last_purchase, 0) > 30 AS is_lapsed_purchaser,
    CASE r >= 4
        WHEN true THEN if(f >= 4, 'Champion', 'Recent customer')
        WHEN false THEN if(greatest(f, m) >= 4, 'At-risk high value', 'Lapsing customer')
        ELSE 'Non-purchaser'
    END AS rfm_segment
FROM shoppers LEFT JOIN scores USING (as_of, user_pseudo_id)
