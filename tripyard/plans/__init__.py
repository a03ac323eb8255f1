"""Analytical trip queries, built as lazy plans that compose with any source or layout."""
