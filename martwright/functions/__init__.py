"""Column expressions and small value helpers. Everything here compiles to built-in Spark functions."""
