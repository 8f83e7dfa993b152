SELECT * FROM holdings
