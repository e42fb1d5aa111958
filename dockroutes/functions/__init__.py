"""Column expressions for timezone-naive timestamps, keys, text fields and distances."""
