WITH archived AS (
    SELECT
        struct_pack(first_name, last_name, gender, city, state, zip, email, nationality, tran_date)
            AS sale,
        count(*) AS n
    FROM records
    GROUP BY ALL
),
stored AS (
    SELECT
        struct_pack(first_name, last_name, gender, city, state, zip, email, nationality, tran_date)
            AS sale,
        count(*) AS n
    FROM details
    GROUP BY ALL
)
SELECT
    unnest(sale),
    coalesce(archived.n, 0) AS archive_rows,
    coalesce(stored.n, 0) AS detail_rows,
    CASE
        WHEN stored.n IS NULL THEN 'missing_in_detail'
        WHEN archived.n IS NULL THEN 'missing_in_archive'
        ELSE 'count_differs'
    END AS finding
FROM archived
FULL JOIN stored USING (sale)
WHERE archived.n IS DISTINCT FROM stored.n
