"""Data quality checks and profiling that substitute for database constraints and validate the model against the data."""
