SELECT
    purchase_date,
    count(*) AS transactions,
    ifnull(sum(revenue_usd), 0) AS revenue_usd,
    count(*) FILTER (transaction_id IS DISTINCT FROM transaction_key) AS unidentified_orders
FROM shop_purchases JOIN shop_events_flat USING (event_id)
GROUP BY 1
