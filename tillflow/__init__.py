"""Batch and streaming Spark jobs that ingest point-of-sale invoices and text and build reports."""

__version__ = "0.1.0"
