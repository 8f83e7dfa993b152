SELECT * FROM listing
