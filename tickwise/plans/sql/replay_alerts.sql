SELECT * FROM fired
