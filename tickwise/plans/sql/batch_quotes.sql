SELECT * FROM quotes
