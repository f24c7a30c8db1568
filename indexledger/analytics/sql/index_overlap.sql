SELECT * FROM overlapping
