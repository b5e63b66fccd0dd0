SELECT * FROM whourly
