SELECT * FROM eng
