"""Catalog tables and views, their storage layouts, and the scan cost of each layout."""
