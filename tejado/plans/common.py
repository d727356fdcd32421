"""Shared pieces of the jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tejado.session import run_folder
from tejado.sources.tables import write_table

# Default load time and reporting date of the jobs.
DEFAULT_AS_OF = datetime(2026, 12, 31, 0, 0, 0)


def write_outputs(spark: SparkSession, job: str, tables: dict[str, DataFrame],
                  out_dir: str | None = None) -> dict[str, str]:
    """Write each table as a Parquet snapshot under one new folder; return their paths."""
    folder = out_dir or run_folder(spark, job)
    paths = {}
    for name, df in tables.items():
        path = f"{folder}/{name}"
        write_table(df, path)
        paths[name] = path
    return paths
