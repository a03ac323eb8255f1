"""Data quality checks and audits for rows that loading and staging would silently merge or drop."""
