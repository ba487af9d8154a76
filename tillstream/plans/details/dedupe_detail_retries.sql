WITH writes AS (SELECT * EXCLUDE (tran_year, money, customer) FROM details)
SELECT *, count(*) OVER sale AS copies
FROM writes
WHERE email IS NOT NULL AND tran_date IS NOT NULL
WINDOW sale AS (
    PARTITION BY first_name, last_name, gender, city, state, zip, email, nationality, tran_date
)
QUALIFY row_number() OVER (
    sale ORDER BY
        written_at, user_id NULLS FIRST, tran_card_type NULLS FIRST, product_id NULLS FIRST,
        tran_amount NULLS FIRST
) = 1
UNION ALL
SELECT *, count(*) FROM writes WHERE email IS NULL OR tran_date IS NULL GROUP BY ALL
