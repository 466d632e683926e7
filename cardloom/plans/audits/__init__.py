"""Data quality checks on the raw tables: shapes, missing values, duplicates and referential integrity."""
