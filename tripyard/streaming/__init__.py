"""Structured Streaming versions of the ingestion, staging, data quality and scoring jobs.

By default, each job processes all available data and stops, then resumes from its checkpoint on the
next run. Pass a ``trigger`` such as ``{"processingTime": "1 minute"}`` to keep it running. No job
uses a watermark, because a trip may arrive years after its pickup and must not be dropped.
"""
