WITH RECURSIVE
bought AS (SELECT DISTINCT username, product_id FROM account_sales WHERE product_id IS NOT NULL),
everyone AS (SELECT count(DISTINCT username) AS accounts FROM bought),
frequent(products, buyers) AS (
    SELECT []::VARCHAR[], list(DISTINCT username) FROM bought
    UNION ALL
    SELECT list_append(products, product_id), list(username)
    FROM (SELECT products, unnest(buyers) AS username FROM frequent) JOIN bought USING (username)
    WHERE len(products) = 0 OR product_id > products[-1]
    GROUP BY products, product_id
    HAVING count(*) >= 3 AND 500 * count(*) >= (FROM everyone)
),
rules AS (
    SELECT [other FOR other IN products IF other <> product_id] AS bought_with, *
    FROM (SELECT products, unnest(products) AS product_id, len(buyers) AS buyer_count FROM frequent)
    WHERE len(products) > 1
)
SELECT
    bought_with,
    product_id,
    buyer_count,
    buyer_count / len(rest.buyers) AS confidence,
    confidence / (len(alone.buyers) / (FROM everyone)) AS lift
FROM rules
JOIN frequent AS rest ON rest.products = bought_with
JOIN frequent AS alone ON alone.products = [product_id]
