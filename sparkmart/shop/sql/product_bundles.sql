WITH RECURSIVE population AS (SELECT count(DISTINCT basket) AS n FROM basket_products),
occurrences(basket, products) AS (
    SELECT DISTINCT basket, []::VARCHAR[] FROM basket_products
    UNION ALL
    SELECT basket, list_append(products, product)
    FROM occurrences JOIN basket_products USING (basket)
    WHERE len(products) < 4 AND ifnull(product > products[-1], true)
    QUALIFY count(*) OVER (PARTITION BY products, product)
        >= (SELECT greatest(3, n / 500) FROM population)
)
SELECT
    products[1] AS product_1, products[2] AS product_2,
    products[3] AS product_3, products[4] AS product_4,
    len(products) AS bundle_size,
    count(*) AS transactions,
    count(*) / (SELECT n FROM population) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
