WITH last_orders AS (
    SELECT DISTINCT ON (user_pseudo_id) *
    FROM order_categories
    ORDER BY purchase_ts DESC, transaction_key DESC
)
SELECT DISTINCT ON (user_pseudo_id)
    user_pseudo_id,
    transaction_key AS last_transaction_key,
    to_category AS next_best_category,
    probability,
    segment
FROM last_orders
LEFT JOIN next_category
    ON segment IN (acquisition_channel, 'All customers')
    AND list_contains(categories, from_category)
    AND NOT list_contains(categories, to_category)
ORDER BY segment = 'All customers', probability DESC, to_category
