WITH lenient AS (
    SELECT
        *,
        item ->> '$.user.location.zip' AS zip_text,
        CASE WHEN zip_text SIMILAR TO '[0-9A-Za-z][0-9A-Za-z -]{0,9}'
            AND zip_text SIMILAR TO '.*\d.*' THEN zip_text END AS found_zip,
        [
            try_cast(CASE
                WHEN sent SIMILAR TO '(19|20)\d\d(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])'
                    THEN epoch(try_strptime(sent, '%Y%m%d'))
                WHEN sent SIMILAR TO '-?\d+'
                    THEN coalesce(try_cast(sent AS INTEGER), floor(try_cast(sent AS BIGINT) / 1000))
                WHEN sent SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?'
                    THEN epoch(try_cast(sent[:19] AS TIMESTAMP))
            END AS INTEGER)
            FOR sent IN [item ->> '$.user.registered', item ->> '$.user.dob']
        ] AS found_dates,
        tran_detail ->> '$.tran_card_type' AS card_text,
        CASE WHEN card_text[1] NOT IN ('', '[', '{') AND card_text NOT IN ('true', 'false')
            THEN [card_text] END AS found_cards,
        trim(tran_detail ->> '$.tran_amount', ' ') AS amount_text,
        CASE WHEN amount_text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            AND isfinite(try_cast(amount_text AS DOUBLE))
            THEN amount_text::DOUBLE END AS found_amount
    FROM sales
)
SELECT
    msg_partition,
    msg_offset,
    user_pos,
    coalesce(zip::VARCHAR, found_zip) AS zip,
    coalesce(registered, found_dates[1]) AS registered,
    coalesce(dob, found_dates[2]) AS dob,
    coalesce(tran_card_type, found_cards) AS tran_card_type,
    coalesce(tran_amount, found_amount) AS tran_amount,
    concat_ws(
        ',',
        CASE WHEN zip IS NULL AND found_zip IS NOT NULL THEN 'zip' END,
        CASE WHEN registered IS NULL AND found_dates[1] IS NOT NULL THEN 'registered' END,
        CASE WHEN dob IS NULL AND found_dates[2] IS NOT NULL THEN 'dob' END,
        CASE WHEN tran_card_type IS NULL AND found_cards IS NOT NULL THEN 'tran_card_type' END,
        CASE WHEN tran_amount IS NULL AND found_amount IS NOT NULL THEN 'tran_amount' END
    ) AS recovered
FROM lenient
WHERE recovered <> ''
