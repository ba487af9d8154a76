SELECT
    tran_card_type,
    count(tran_card_type) AS tran_card_type_count,
    sum(
        CASE WHEN regexp_full_match(tran_card_type, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN tran_card_type::DOUBLE END
    ) AS total_as_written,
    sum(money)::DOUBLE AS tran_card_type_total_sales
FROM details
GROUP BY ALL
