"""Files on any storage that Spark reads, through Hadoop's file system classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado.session import run_folder

BUFFER = 1 << 20


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and ``path`` as it names it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_json_document(spark: SparkSession, path: str, pieces: list[str | DataFrame]) -> None:
    """Write one JSON file from pieces: text as it is, and tables of one column of JSON values as list items.

    Spark writes each table's items in parallel.  The parts are then copied
    into the file one behind the other as streams, so no process holds more
    than a buffer.  An existing file is an error.
    """
    fs, target = file_system(spark, path)
    copy = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    folders = {}
    for at, piece in enumerate(pieces):
        if isinstance(piece, DataFrame):
            folders[at] = run_folder(spark, "json_document")
            piece.select(F.concat(F.lit(","), piece[0])).write.text(folders[at])
    out = fs.create(target, False)
    try:
        for at, piece in enumerate(pieces):
            if at not in folders:
                out.write(bytearray(piece.encode()))
                continue
            parts_fs, folder = file_system(spark, folders[at])
            parts = sorted((s.getPath().getName(), s.getPath()) for s in parts_fs.listStatus(folder)
                           if s.getPath().getName().startswith("part-") and s.getLen())
            for number, (_, part) in enumerate(parts):
                source = parts_fs.open(part)
                source.seek(0 if number else 1)  # the first item has no comma before it
                copy(source, out, BUFFER, False)
                source.close()
    finally:
        out.close()


def count_listed_items(spark: SparkSession, path: str) -> DataFrame:
    """``list, items``: the named lists of a document by ``write_json_document`` and their numbers of items.

    Each list's name (without quotes in it) starts a line, with the first item, an object, behind it, and every
    further item is a line that starts with a comma.  So the document is read
    in parallel, however long it is.
    """
    lines = spark.read.text(path, lineSep="\n").select("value", F.struct(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("at"))
    heading = r'^"([^"]*)": \[(.?)'
    starts = lines.filter(F.col("value").rlike(heading)).select(
        F.regexp_extract("value", heading, 1).alias("list"), F.col("at").alias("start"),
        (F.regexp_extract("value", heading, 2) == "{").cast("bigint").alias("first"))
    # A few names, each with the place where the next list starts.
    spans = starts.withColumn("end", F.lead("start").over(Window.orderBy("start")))
    further = lines.filter(F.col("value").startswith(",{")).select("at")
    inside = (F.col("at") > F.col("start")) & (F.col("end").isNull() | (F.col("at") < F.col("end")))
    counted = further.join(F.broadcast(spans), inside).groupBy("list").agg(F.count(F.lit(1)).alias("more"))
    return starts.join(counted, "list", "left").select("list", (F.col("first") + F.coalesce("more", F.lit(0))).alias("items"))
