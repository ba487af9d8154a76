SELECT * EXCLUDE (written_at, tran_year, money, customer), false AS restored FROM details
UNION ALL
SELECT
    user_id, first_name, last_name, gender, city, state, zip, email, nationality,
    tran_card_type, tran_date, product_id, tran_amount, true
FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM records) AS r
WHERE NOT EXISTS (
    SELECT 1
    FROM details AS d
    WHERE (d.first_name, d.last_name, d.gender, d.city, d.state, d.zip, d.email, d.nationality,
            d.tran_date)
        IS NOT DISTINCT FROM
        (r.first_name, r.last_name, r.gender, r.city, r.state, r.zip, r.email, r.nationality,
            r.tran_date)
)
