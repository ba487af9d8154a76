WITH fields AS (
    SELECT
        version,
        unnest(['zip', 'registered', 'dob', 'tran_card_type', 'tran_amount']) AS field_name,
        unnest([
            zip IS NOT NULL,
            registered IS NOT NULL,
            dob IS NOT NULL,
            tran_card_type IS NOT NULL,
            tran_amount IS NOT NULL
        ]) AS is_valid,
        unnest([
            json_type(item, '$.user.location.zip'),
            json_type(item, '$.user.registered'),
            json_type(item, '$.user.dob'),
            json_type(tran_detail, '$.tran_card_type'),
            json_type(tran_detail, '$.tran_amount')
        ]) AS sent_type
    FROM sales
)
SELECT
    version,
    field_name,
    count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (NOT is_valid AND sent_type <> 'NULL') AS misfit_count,
    count(*) FILTER (coalesce(sent_type, 'NULL') = 'NULL') AS absent_count
FROM fields
GROUP BY ALL
