"""Column expressions shared by several jobs. All are built-in Spark functions."""
