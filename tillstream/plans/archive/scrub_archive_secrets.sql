SELECT * EXCLUDE (password, salt, md5, sha1, sha256, tran_year, money, json_line) FROM records
