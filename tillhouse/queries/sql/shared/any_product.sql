-- A catalog under which no record breaks the product rule.
product_catalog AS (
    SELECT DISTINCT clean_produto AS produto, clean_categoria AS categoria FROM cleaned
)
