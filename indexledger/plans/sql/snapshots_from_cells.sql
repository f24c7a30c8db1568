SELECT * FROM joined_cells
