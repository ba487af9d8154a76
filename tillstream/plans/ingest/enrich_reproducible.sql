WITH hashed AS (
    SELECT
        *,
        coalesce(seed, '') || '|' || user_pos || '|' AS token,
        ('0x' || md5(token || 'user')[:8])::BIGINT AS user_bits,
        ('0x' || md5(token || 'prod')[:8])::BIGINT AS product_bits,
        ('0x' || md5(token || 'card')[:8])::BIGINT AS card_bits,
        ('0x' || md5(token || 'amt')[:8])::BIGINT AS amount_bits,
        (abs(tran_amount)::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT AS cents
    FROM sales
)
SELECT
    msg_partition,
    msg_offset,
    user_pos,
    username || ((user_bits * 1000 + 2147483648) // 4294967296) AS user_id,
    product_id || ((product_bits * 100 + 2147483648) // 4294967296) AS product_id,
    tran_card_type[1 + card_bits % nullif(len(tran_card_type), 0)] AS tran_card_type,
    (sign(tran_amount) * ((amount_bits * cents + 2147483648) // 4294967296))::DOUBLE / 100
        AS tran_amount,
    strftime(sold_at, '%Y-%m-%d %H:%M:%S') AS tran_date,
    year(sold_at)::INTEGER AS tran_year
FROM hashed
