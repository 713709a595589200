-- Every order with its known categories and its shopper's channel.
SELECT
    user_pseudo_id, purchase_ts, transaction_key, acquisition_channel,
    ARRAY(
        SELECT DISTINCT item_category
        FROM shop_funnel_items i
        WHERE i.transaction_key = o.transaction_key
            AND item_category NOT IN ('', '(not set)', '<Other>', '(data deleted)')
        ORDER BY 1
    ) AS categories
FROM shop_purchases o JOIN user_acquisition USING (user_pseudo_id)
