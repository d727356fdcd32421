"""Pieces shared by the training-data operators."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.session import run_folder

# White space between words: the space and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Largest table, in bytes of its rows, that a join sends to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024

# Spark setting that deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark setting for the largest portion of a table, in bytes, that a Python worker gets at once.
PORTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str, portion_bytes: int | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    Later steps read the files instead of repeating the work, and a lost
    executor costs only its running tasks.  What the write shuffled is deleted
    at once, so that the disk holds the shuffles of one step at a time.
    With ``portion_bytes``, Python workers get no more than about so much at
    once, however long the texts are.
    """
    path, conf = run_folder(df.sparkSession, f"llm/{name}"), df.sparkSession.conf
    settings = {SHUFFLE_CLEANUP: "true"} | ({PORTION: str(portion_bytes)} if portion_bytes else {})
    before = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a stored table for a broadcast join if its counted rows are small; else leave a shuffle join."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def row_key(df: DataFrame, *columns: str) -> Column:
    """One 64-bit key for the values of ``columns``; never null, and equal for repeated rows."""
    return F.xxhash64(*[df[c] for c in columns])


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_library(spark: SparkSession) -> SparkSession:
    """Let Python workers import this library from where the session's own process found it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark
