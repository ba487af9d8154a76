SELECT
    refund.msg_partition,
    refund.msg_offset,
    refund.user_pos,
    refund.username,
    refund.product_id,
    refund.tran_amount,
    purchase.sent_at AS purchased_at,
    purchase.msg_partition AS purchase_partition,
    purchase.msg_offset AS purchase_offset,
    purchase.tran_amount AS purchase_amount
FROM (FROM sales WHERE tran_amount < 0) AS refund
LEFT JOIN (FROM account_sales WHERE tran_amount > 0) AS purchase
    ON purchase.username = refund.username
    AND purchase.product_id = refund.product_id
    AND purchase.sent_at < refund.sent_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY refund.msg_partition, refund.msg_offset, refund.user_pos
    ORDER BY purchase.sent_at DESC, purchase.msg_partition DESC, purchase.msg_offset DESC
)
