"""Registry and feed files as crawlers leave them: whole JSON documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado.functions.jsonvalues import PAYLOAD_TYPE
from tejado.schemas import REGISTRY_FIELDS, REGISTRY_TYPES, ddl
from tejado.sources.files import exists

FEED_RECORD = f"record_id bigint, source_file string, drop_id bigint, arrived_at timestamp, item_pos int, obj {PAYLOAD_TYPE}"


def read_registry(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Source registry entries of JSON files, each a list of entries, in the order of ``files`` (name to path).

    ``registry_file`` is the file's name in ``files`` and ``entry_pos`` counts
    the entries of all files from 0.  A missing file is skipped; one that is
    not JSON is an error.  The registry is configuration of a few hundred
    entries.
    """
    schema = ddl(REGISTRY_FIELDS, REGISTRY_TYPES)
    parts = [spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
             .select("*", F.lit(name).alias("registry_file"), F.lit(at).alias("_file"), F.monotonically_increasing_id().alias("_at"))
             for at, (name, path) in enumerate(files.items()) if exists(spark, path)]
    if not parts:
        return spark.createDataFrame([], f"{schema}, registry_file string, entry_pos int")
    place = F.row_number().over(Window.orderBy("_file", "_at")) - 1
    return reduce(DataFrame.unionByName, parts).withColumn("entry_pos", place).drop("_file", "_at")


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all ``*.json`` feed files in ``folder``, parsed: ``obj`` maps each record's keys to its values.

    A file holds a list of records or a single one, and is one drop; its name
    is the key of its source.  A file that does not parse gives one record
    without ``obj``.  A missing or empty folder gives no records.  Files are read in
    parallel, but each as a whole, so one must fit a task's memory.
    """
    if not exists(spark, folder):
        return spark.createDataFrame([], FEED_RECORD)
    files = (spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
             .select("value", F.col("_metadata.file_name").alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("arrived_at")))
    listed = F.when(F.ltrim(F.translate("value", "\t\r\n﻿", "   ")).startswith("["), F.col("value")).otherwise(
        F.concat(F.lit("["), "value", F.lit("]")))
    items = F.from_json(listed, f"array<{PAYLOAD_TYPE}>", {"allowSingleQuotes": "false"})
    records = files.select("source_file", "arrived_at", F.posexplode_outer(items).alias("at", "obj"))
    return records.select(
        F.xxhash64("source_file", "at").alias("record_id"), "source_file", F.lit(0).cast("bigint").alias("drop_id"),
        "arrived_at", F.coalesce("at", F.lit(0)).alias("item_pos"), "obj")
