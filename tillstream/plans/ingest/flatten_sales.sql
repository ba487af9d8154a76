SELECT * EXCLUDE (sent_at, sold_at, item, tran_detail) FROM sales
