SELECT
    customer,
    row_count,
    spent::DOUBLE AS total_sales,
    row_number() OVER ranking AS value_rank,
    (sum(spent) OVER ranking)::DOUBLE / nullif(sum(spent) OVER (), 0)::DOUBLE AS running_share
FROM (
    SELECT customer, count(*) AS row_count, coalesce(sum(money), 0) AS spent
    FROM details
    WHERE customer IS NOT NULL
    GROUP BY customer
)
WINDOW ranking AS (ORDER BY spent DESC, customer)
