SELECT * FROM alpha
