"""Data quality reports on the recorded feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics.quality import (
    broken_rules,
    clock_faults,
    find_corrected_fields,
    field_profile,
    audit_files,
    reconcile_sources,
    find_duplicate_files,
    find_unknown_fields,
)
from tillflow.sources.recording import Recording


def invoice_rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check bronze invoices for completeness and consistency, returning one row per violation."""
    return broken_rules(Recording(spark, data_dir).bronze_invoices())


def till_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamps per POS terminal that are unset, in seconds, future or minute-truncated."""
    return clock_faults(Recording(spark, data_dir).bronze_invoices())


def invoice_corrected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each invoice correction in bronze with its changed fields and amount difference."""
    return find_corrected_fields(Recording(spark, data_dir).bronze_invoices())


def invoice_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed file for lines that reach the line item table or are silently dropped."""
    return audit_files(Recording(spark, data_dir).invoice_file_lines())


def invoice_files_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files redelivered under a new name, whose invoices are ingested twice."""
    return find_duplicate_files(Recording(spark, data_dir).invoice_file_lines())


def invoice_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields in the landed files that are missing from the declared schema."""
    return find_unknown_fields(Recording(spark, data_dir).invoice_file_lines())


def bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings and distinct values per scalar invoice field and ingest date."""
    return field_profile(Recording(spark, data_dir).bronze_invoices())


def files_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the files and the topic by invoice number, comparing presence and content."""
    recording = Recording(spark, data_dir)
    return reconcile_sources(recording.invoice_file_lines(), recording.messages())
