SELECT
    user_id, first_name, last_name, gender, city, state, zip, email, nationality,
    tran_card_type, tran_date, product_id, tran_amount
FROM records
