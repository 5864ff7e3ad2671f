"""Reading the typed and raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "readings"
RULE_CHANGES = "rule_changes"
TELEMETRY_RECORDS = "telemetry_records"
RULE_RECORDS = "rule_records"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; Parquet keeps the schema, and Catalyst
    pushes filters and column pruning into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READINGS)


def rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RULE_CHANGES)


def telemetry_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TELEMETRY_RECORDS)


def rule_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RULE_RECORDS)
