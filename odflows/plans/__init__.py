"""Jobs over the landed tables: each reads a data folder and returns a DataFrame."""
