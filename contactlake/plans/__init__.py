"""The named jobs of the library: each takes (spark, data_dir) and returns a DataFrame."""
