WITH RECURSIVE strong AS (
    SELECT product_a, product_b
    FROM product_affinity
    WHERE transactions_with_both >= 2
        AND 5 * transactions_with_both >= greatest(transactions_with_a, transactions_with_b)
),
reach(product, relative) AS (
    SELECT product_a, product_a FROM strong
    UNION
    SELECT product, product_b FROM reach JOIN strong ON product_a = relative
)
SELECT
    product,
    min(relative) AS family_id,
    count(*) AS family_size,
    (SELECT count(*) FROM strong WHERE product_a = product) AS links
FROM reach
GROUP BY product
