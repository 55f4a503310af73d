"""Column expressions shared across jobs. All use built-in Spark functions and accept a column or column name."""
