"""The feed refresh as separate monthly runs that resume from the tables their predecessor left."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.operators import ingest, loads
from tejado.plans.common import DEFAULT_AS_OF
from tejado.plans.ingest_jobs import normalized_tables, sort_records
from tejado.schemas import COMMUNITY_COLUMNS, LISTING_COLUMNS
from tejado.session import run_folder
from tejado.sources.files import is_dir
from tejado.sources.keyed_tables import KeyedTable
from tejado.sources.tables import read_table, write_table

RUN_LOG = ("month date, drops bigint, records bigint, errors bigint, listings_added bigint, listings_updated bigint, "
           "posts_added bigint, posts_updated bigint, folder string")


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per finished run, with the folder of its records and of those it set aside."""
    path = f"{folder}/run_log"
    return spark.read.schema(RUN_LOG).parquet(path) if is_dir(spark, path) else spark.createDataFrame([], RUN_LOG)


def _added_and_updated(table: KeyedTable, rows: DataFrame, schema, version: int) -> tuple[int, int]:
    """How many of the rows' keys the table lacked and held before ``version``."""
    held = table.touched_by(rows, schema, version).select(*table.keys).withColumn("_held", F.lit(True))
    keys = rows.select(*table.keys).distinct().join(held.hint("merge"), list(table.keys), "left")
    return keys.agg(F.count_if(F.col("_held").isNull()), F.count_if("_held")).first()


def run_month(spark: SparkSession, feed_records: DataFrame, feed_sources: DataFrame, schemas: dict, month: date,
              folder: str, as_of: datetime = DEFAULT_AS_OF, buckets: int = 64) -> None:
    """Merge the records that arrived in ``month`` into the tables in ``folder`` and log the run.

    A month in the log is left alone.  A run that stopped half-way is done
    again: what it merged counts as one version of each table, and its
    counts look at the version before.
    """
    if read_run_log(spark, folder).filter(F.col("month") == F.lit(month)).head(1):
        return
    own = f"{folder}/runs/{month:%Y-%m}-{uuid.uuid4().hex}"
    arrived = feed_records.filter(F.trunc(F.to_date("arrived_at"), "month") == F.lit(month))
    records = sort_records(spark, arrived, feed_sources, as_of, own)
    write_table(ingest.quarantined(records), f"{own}/feed_quarantine")
    errors = spark.read.parquet(f"{own}/feed_quarantine").count()
    taken = records.agg(F.count_distinct("drop_id"), F.count_distinct("record_id")).first()
    version, counts = month.year * 12 + month.month, []
    for name, keys, rows in zip(("listings", "community_content"), (loads.LISTING_KEY, loads.POST_KEY), normalized_tables(records)):
        table, schema = KeyedTable(f"{folder}/{name}", tuple(keys), buckets), schemas[name]

        def upsert(stored: DataFrame, all_rows: DataFrame, name=name, rows=rows) -> DataFrame:
            if name == "listings":
                return loads.listing_upsert(stored, rows, ingest.ORDER, all_rows)
            return loads.community_load(stored, rows, as_of, all_rows)

        counts += _added_and_updated(table, rows, schema, version)
        table.merge(rows, version, schema, upsert)
    log = spark.createDataFrame([(month, *taken, errors, *counts, own)], RUN_LOG)
    write_table(log, f"{folder}/run_log", "append")


def monthly_runs_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Run every month of the feed that ``out_dir`` hasn't seen yet, oldest first; return the log of all runs.

    The tables start empty.  A later call with the same folder, in any
    session, goes on after the last finished month.
    """
    folder = out_dir or run_folder(spark, "monthly_runs")
    records, sources = read_table(spark, tables_dir, "feed_records"), read_table(spark, tables_dir, "feed_sources")
    schemas = {"listings": read_table(spark, tables_dir, "listings").select(*LISTING_COLUMNS).schema,
               "community_content": read_table(spark, tables_dir, "community_content").select(*COMMUNITY_COLUMNS).schema}
    months = ingest.registered_records(records, sources).select(
        F.trunc(F.to_date("arrived_at"), "month").alias("month")).filter("month is not null").distinct()
    for row in months.orderBy("month").collect():  # one row a month
        run_month(spark, records, sources, schemas, row.month, folder, as_of)
    return read_run_log(spark, folder).drop("folder")
