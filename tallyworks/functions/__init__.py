"""Column helpers that compile to built-in Spark expressions."""
