SELECT * FROM rec
