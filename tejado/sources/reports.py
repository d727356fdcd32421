"""CSV files with a header (optionally with a byte-order mark), JSON lines and the export log."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tejado.sources.files import exists

BOM = "﻿"


def _flat(df: DataFrame) -> DataFrame:
    """Nested values (arrays, maps, structs) as JSON text, since CSV holds only scalars."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, bom: bool = False, single_file: bool = False) -> None:
    """UTF-8 CSV with a header (written even when empty); quotes doubled; values never trimmed.

    ``single_file`` coalesces to one part and is meant for bounded report
    tables only.  With ``bom`` the first header name starts with U+FEFF, so
    the file opens as UTF-8 in spreadsheet tools.
    """
    out = _flat(df)
    if bom and out.columns:
        out = out.withColumnRenamed(out.columns[0], BOM + out.columns[0])
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("errorifexists").option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``columns`` of CSV files with a header, all as text, with line breaks, quotes and outer spaces as written.

    Empty values and columns that the file lacks are empty text.  A missing
    path and an empty file give no rows.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    found = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    found = found.toDF(*[c.removeprefix(BOM) for c in found.columns])
    return found.select(*[F.coalesce(F.col(f"`{c}`") if c in found.columns else F.lit(None), F.lit("")).alias(c)
                          for c in columns])


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines with explicit nulls; non-ASCII text is written as UTF-8, not escaped."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def append_export_log(history: DataFrame, report_type: str, format_name: str, filename: str,
                      filters: dict[str, str], as_of: datetime, path: str) -> DataFrame:
    """Write the export log with one ``completed`` row appended (next id) as a new snapshot."""
    start = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    row = start.select(
        (F.col("_m") + 1).cast("bigint").alias("id"), F.lit(report_type).alias("report_type"),
        F.lit(format_name).alias("format"), F.lit(filename).alias("filename"),
        F.lit(json.dumps(filters, ensure_ascii=False) if filters else "").alias("filters"),
        F.lit("completed").alias("status"), F.lit(as_of).cast("timestamp_ntz").alias("created_at"))
    out = history.unionByName(row.select(*history.columns))
    out.write.mode("errorifexists").parquet(path)
    return out
