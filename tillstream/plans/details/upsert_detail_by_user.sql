SELECT * EXCLUDE (tran_year, money, customer)
FROM details
WHERE user_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY
        written_at DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
        gender DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip DESC NULLS LAST,
        email DESC NULLS LAST, nationality DESC NULLS LAST, tran_card_type DESC NULLS LAST,
        tran_date DESC NULLS LAST, product_id DESC NULLS LAST, tran_amount DESC NULLS LAST
) = 1
