WITH lines AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY product) AS baskets,
        count(DISTINCT basket) OVER () AS all_baskets
    FROM basket_products
)
SELECT
    x.product AS product_a,
    y.product AS product_b,
    count(*) AS transactions_with_both,
    x.baskets AS transactions_with_a,
    y.baskets AS transactions_with_b,
    count(*) / all_baskets AS support,
    count(*) / x.baskets AS confidence,
    confidence / (y.baskets / all_baskets) AS lift
FROM lines x JOIN lines y USING (basket, all_baskets)
WHERE x.product <> y.product
GROUP BY x.product, y.product, x.baskets, y.baskets, all_baskets
