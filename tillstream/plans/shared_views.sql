-- Views over the input tables that the jobs' statements share.
WITH messages AS (
    SELECT
        msg_partition,
        msg_offset,
        msg_value,
        text,
        make_timestamp(epoch_us(msg_timestamp)) AS sent_at,
        CASE WHEN regexp_matches(text, '^\s*\{') THEN try_cast(text AS JSON) END AS payload,
        CASE WHEN json_type(payload, '$.results') = 'ARRAY' THEN payload -> '$.results[*]' END
            AS items,
        coalesce(len(items), 0) AS sale_count,
        payload ->> '$.nationality' AS nationality,
        payload ->> '$.seed' AS seed,
        payload ->> '$.version' AS version,
        CASE WHEN json_type(payload, '$.tran_detail.tran_card_type') = 'ARRAY'
            THEN payload ->> '$.tran_detail.tran_card_type[*]' END AS tran_card_type,
        payload ->> '$.tran_detail.product_id' AS product_id,
        CASE WHEN json_type(payload, '$.tran_detail.tran_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (payload ->> '$.tran_detail.tran_amount')::DOUBLE END AS tran_amount
    FROM (SELECT *, decode(msg_value, 'replace') AS text FROM tran_messages)
),

sales AS (
    SELECT
        msg_partition,
        msg_offset,
        user_pos,
        item ->> '$.user.gender' AS gender,
        item ->> '$.user.name.title' AS title,
        item ->> '$.user.name.first' AS "first",
        item ->> '$.user.name.last' AS "last",
        item ->> '$.user.location.street' AS street,
        item ->> '$.user.location.city' AS city,
        item ->> '$.user.location.state' AS state,
        CASE WHEN json_type(item, '$.user.location.zip') LIKE '%BIGINT'
            THEN try_cast(item ->> '$.user.location.zip' AS INTEGER) END AS zip,
        item ->> '$.user.email' AS email,
        item ->> '$.user.username' AS username,
        item ->> '$.user.password' AS password,
        item ->> '$.user.salt' AS salt,
        item ->> '$.user.md5' AS md5,
        item ->> '$.user.sha1' AS sha1,
        item ->> '$.user.sha256' AS sha256,
        CASE WHEN json_type(item, '$.user.registered') LIKE '%BIGINT'
            THEN try_cast(item ->> '$.user.registered' AS INTEGER) END AS registered,
        CASE WHEN json_type(item, '$.user.dob') LIKE '%BIGINT'
            THEN try_cast(item ->> '$.user.dob' AS INTEGER) END AS dob,
        item ->> '$.user.phone' AS phone,
        item ->> '$.user.cell' AS cell,
        item ->> '$.user.PPS' AS pps,
        item ->> '$.user.picture.large' AS large,
        item ->> '$.user.picture.medium' AS medium,
        item ->> '$.user.picture.thumbnail' AS thumbnail,
        nationality,
        seed,
        version,
        tran_card_type,
        product_id,
        tran_amount,
        sent_at,
        make_timestamp(registered::BIGINT * 1000000) AS sold_at,
        item,
        tran_detail
    FROM (
        SELECT
            * EXCLUDE (msg_value, text, payload, items),
            payload -> '$.tran_detail' AS tran_detail,
            unnest(items) AS item,
            unnest(range(sale_count))::INTEGER AS user_pos
        FROM messages
    )
),

account_sales AS (SELECT * FROM sales WHERE username <> ''),

records AS (
    SELECT
        line_id,
        line ->> '$.gender' AS gender,
        line ->> '$.title' AS title,
        line ->> '$.first_name' AS first_name,
        line ->> '$.last_name' AS last_name,
        line ->> '$.street' AS street,
        line ->> '$.city' AS city,
        line ->> '$.state' AS state,
        CASE WHEN json_type(line, '$.zip') LIKE '%BIGINT'
            THEN try_cast(line ->> '$.zip' AS INTEGER) END AS zip,
        line ->> '$.email' AS email,
        line ->> '$.user_id' AS user_id,
        line ->> '$.password' AS password,
        line ->> '$.salt' AS salt,
        line ->> '$.md5' AS md5,
        line ->> '$.sha1' AS sha1,
        line ->> '$.sha256' AS sha256,
        CASE WHEN json_type(line, '$.registered') LIKE '%BIGINT'
            THEN try_cast(line ->> '$.registered' AS INTEGER) END AS registered,
        CASE WHEN json_type(line, '$.dob') LIKE '%BIGINT'
            THEN try_cast(line ->> '$.dob' AS INTEGER) END AS dob,
        line ->> '$.phone' AS phone,
        line ->> '$.cell' AS cell,
        line ->> '$.PPS' AS pps,
        line ->> '$.large' AS large,
        line ->> '$.medium' AS medium,
        line ->> '$.thumbnail' AS thumbnail,
        line ->> '$.nationality' AS nationality,
        line ->> '$.seed' AS seed,
        line ->> '$.version' AS version,
        line ->> '$.tran_card_type' AS tran_card_type,
        line ->> '$.product_id' AS product_id,
        CASE WHEN json_type(line, '$.tran_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (line ->> '$.tran_amount')::DOUBLE END AS tran_amount,
        line ->> '$.tran_date' AS tran_date,
        CASE WHEN length(tran_date) = 19 AND try_cast(tran_date AS TIMESTAMP)::VARCHAR = tran_date
            THEN tran_date[:4]::INTEGER END AS tran_year,
        tran_amount::VARCHAR::DECIMAL(38, 2) AS money,
        json_line
    FROM (SELECT *, try_cast(json_line AS JSON) AS line FROM archive_lines)
    WHERE json_type(line) = 'OBJECT'
),

details AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at),
        CASE WHEN length(tran_date) = 19 AND try_cast(tran_date AS TIMESTAMP)::VARCHAR = tran_date
            THEN tran_date[:4]::INTEGER END AS tran_year,
        tran_amount::VARCHAR::DECIMAL(38, 2) AS money,
        nullif(
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            ''
        ) AS customer
    FROM tran_details
),

year_log AS (
    SELECT * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at) FROM year_count_updates
),

country_log AS (
    SELECT * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at) FROM country_count_updates
),

both_logs (log_name, update_id, written_at, run_id, epoch_id, label, running_count) AS (
    SELECT 'year', update_id, written_at, run_id, epoch_id, tran_year::VARCHAR, tran_year_count
    FROM year_log
    UNION ALL
    SELECT 'country', update_id, written_at, run_id, epoch_id, nationality, tran_country_count
    FROM country_log
)

