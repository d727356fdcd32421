"""Tables that take upserts without being rewritten: rows are kept in buckets by their key's hash.

Every version of a table is a folder with the buckets that it wrote, so a
merge writes only the buckets that its batch touches, and the others stay
where earlier versions left them.  A version counts once it is complete;
what an interrupted merge left is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.sources.files import file_system


@dataclass(frozen=True)
class KeyedTable:
    """The table in ``path``, whose rows lie in ``buckets`` buckets by ``keys``.

    Buckets should hold few files each: about the table's size over 1 GB.
    """

    path: str
    keys: tuple[str, ...]
    buckets: int = 64

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def _versions(self, spark: SparkSession) -> dict[int, str]:
        """Folder of each complete version."""
        fs, root = file_system(spark, self.path)
        names = [s.getPath().getName() for s in (fs.listStatus(root) if fs.exists(root) else ())]
        return {int(name.split("-")[1]): f"{self.path}/{name}" for name in names
                if name.startswith("version-") and fs.exists(file_system(spark, f"{self.path}/{name}/_SUCCESS")[1])}

    def bucket_paths(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """Folder that holds each bucket's rows now, or before version ``before``."""
        found = {}
        for version, folder in sorted(self._versions(spark).items()):
            if before is None or version < before:
                fs, root = file_system(spark, folder)
                names = [s.getPath().getName() for s in fs.listStatus(root)]
                found |= {int(n.removeprefix("_bucket=")): f"{folder}/{n}" for n in names if n.startswith("_bucket=")}
        return found

    def _write(self, rows: DataFrame, version: int) -> None:
        (self._bucketed(rows).repartition("_bucket").write.partitionBy("_bucket")
         .parquet(f"{self.path}/version-{version}-{uuid.uuid4().hex}"))

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as version 0, unless the table exists."""
        if not self._versions(rows.sparkSession):
            self._write(rows, 0)

    def read(self, spark: SparkSession, schema, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        paths = [p for b, p in self.bucket_paths(spark, before).items() if buckets is None or b in buckets]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def touched_by(self, batch: DataFrame, schema, before: int | None = None) -> DataFrame:
        """Rows of the buckets that may hold the batch's keys."""
        return self.read(batch.sparkSession, schema, self._buckets_of(batch), before)

    def _buckets_of(self, batch: DataFrame) -> list[int]:
        return [r[0] for r in self._bucketed(batch).select("_bucket").distinct().collect()]

    def merge(self, batch: DataFrame, version: int, schema, upsert: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write version ``version``: ``upsert(rows, all rows)`` of the buckets whose keys ``batch`` holds, of which no other column is read.

        A complete version is left alone, so a repeated merge changes nothing.
        """
        spark = batch.sparkSession
        if version in self._versions(spark):
            return
        touched = self._buckets_of(batch)
        if touched:
            self._write(upsert(self.read(spark, schema, touched, version), self.read(spark, schema, before=version)), version)
