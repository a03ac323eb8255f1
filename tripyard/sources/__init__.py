"""Readers and writers for data outside the warehouse: Parquet, monthly CSV files and databases."""
