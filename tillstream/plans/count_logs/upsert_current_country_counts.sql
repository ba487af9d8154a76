SELECT nationality, tran_country_count, run_id, epoch_id, update_id
FROM country_log
QUALIFY row_number() OVER (
    PARTITION BY nationality ORDER BY run_id DESC, epoch_id DESC, update_id DESC
) = 1
