SELECT * EXCLUDE (tran_year, money, json_line) FROM records
