"""Column expressions for the dates, numbers and names found in index compositions."""
