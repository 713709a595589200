-- The known products of every order, each once.
SELECT transaction_key AS basket, item_name AS product
FROM shop_funnel_items
WHERE event_name = 'purchase' AND item_name NOT IN ('', '(not set)', '<Other>', '(data deleted)')
GROUP BY ALL
