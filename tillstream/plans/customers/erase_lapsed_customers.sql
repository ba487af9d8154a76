WITH emails AS (
    SELECT email FROM sales
    UNION
    SELECT email FROM details
    WHERE written_at >= (SELECT max(written_at) FROM details) - INTERVAL 720 HOUR
),
stores AS (
    SELECT 'detail' AS store_name, * EXCLUDE (tran_year, money, customer) FROM details
    UNION ALL BY NAME
    SELECT 'archive' AS store_name, * EXCLUDE (tran_year, money, json_line) FROM records
),
marked AS (
    SELECT
        *,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN (
            SELECT translate(
                trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            )
            FROM emails WHERE trim(email, ' ') <> ''
        ) AS active
    FROM stores
),
erased AS (
    SELECT * EXCLUDE (active) FROM marked WHERE active
    UNION ALL BY NAME
    SELECT
        store_name, line_id, nationality, tran_card_type, tran_date, product_id, tran_amount,
        written_at
    FROM marked WHERE active IS NOT TRUE
)
SELECT
    store_name, line_id, user_id, first_name, last_name, gender, city, state, zip, email,
    nationality, tran_card_type, tran_date, product_id, tran_amount, written_at,
    list_count([UNPACK(COLUMNS(* EXCLUDE (store_name, line_id))::VARCHAR)])::INTEGER
        AS filled_fields
FROM erased
