"""Stored tables as Parquet datasets: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "feed_sources", "feed_records", "listings", "listing_batches", "community_content",
    "property_followups", "monitoring_alerts", "kpi_submissions", "watch_lists",
    "alliance_contacts", "export_history", "saved_searches", "search_hits",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a table snapshot as Parquet; ``_SUCCESS`` marks it complete."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
