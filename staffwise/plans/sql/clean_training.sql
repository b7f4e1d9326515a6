SELECT * FROM trn
