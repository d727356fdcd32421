"""Batch-versioned outputs of the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tejado.sources.files import file_system


def _committed(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Folder of each batch that was written to its end (it holds ``_SUCCESS``), by batch id."""
    fs, p = file_system(spark, table_dir)
    found = {}
    for status in fs.listStatus(p) if fs.exists(p) else ():
        name = status.getPath().getName()
        if name.startswith("batch-") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.setdefault(int(name.split("-")[1]), f"{table_dir}/{name}")
    return found


def write_batch(spark: SparkSession, table_dir: str, batch_id: int, make) -> None:
    """Write what ``make()`` returns as the batch's snapshot, unless a complete one exists.

    Every attempt has a folder of its own, so what an interrupted one left
    is neither read nor in the way.
    """
    if batch_id not in _committed(spark, table_dir):
        make().write.parquet(f"{table_dir}/batch-{batch_id}-{uuid.uuid4().hex}")


def batch_paths(spark: SparkSession, table_dir: str, before: int | None = None) -> list[str]:
    """Folders of the complete batches, oldest first."""
    return [path for batch, path in sorted(_committed(spark, table_dir).items()) if before is None or batch < before]


def read_latest(spark: SparkSession, table_dir: str, fallback: DataFrame, before: int | None = None) -> DataFrame:
    paths = batch_paths(spark, table_dir, before)
    return spark.read.parquet(paths[-1]) if paths else fallback
