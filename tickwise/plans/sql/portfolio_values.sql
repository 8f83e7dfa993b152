SELECT * FROM pvalues
