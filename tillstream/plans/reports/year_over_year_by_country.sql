WITH yearly AS (
    SELECT nationality, tran_year, sum(money)::DOUBLE AS total_sales
    FROM details
    WHERE tran_year IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    earlier.total_sales AS previous_total,
    (this.total_sales - earlier.total_sales) / nullif(abs(earlier.total_sales), 0) AS growth
FROM yearly AS this
LEFT JOIN yearly AS earlier
    ON earlier.nationality IS NOT DISTINCT FROM this.nationality
    AND earlier.tran_year = this.tran_year - 1
