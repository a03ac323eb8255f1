"""Tripyard: ingestion, modelling, data quality and ML for taxi trip records with Apache Spark."""

__version__ = "0.1.0"
