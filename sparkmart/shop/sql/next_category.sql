WITH steps AS (
    SELECT
        unnest(['All customers', acquisition_channel]) AS segment,
        categories,
        lead(categories) OVER (PARTITION BY user_pseudo_id ORDER BY purchase_ts, transaction_key)
            AS later
    FROM order_categories
),
origins AS (
    SELECT *, count(*) OVER (PARTITION BY segment, from_category) AS purchase_pairs
    FROM (SELECT *, unnest(categories) AS from_category FROM steps WHERE later IS NOT NULL)
)
SELECT
    segment, from_category, to_category,
    count(*) AS transitions,
    purchase_pairs,
    count(*) / purchase_pairs AS probability,
    rank() OVER (PARTITION BY segment, from_category ORDER BY -count(*), to_category)
        AS rank_in_segment
FROM (SELECT *, unnest(later) AS to_category FROM origins)
WHERE NOT list_contains(categories, to_category)
GROUP BY segment, from_category, to_category, purchase_pairs
