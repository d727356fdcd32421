"""Streaming jobs."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.functions.sentiment import topics
from tejado.operators import ingest, loads, operations
from tejado.plans.common import DEFAULT_AS_OF
from tejado.plans.ingest_jobs import normalized_tables, sort_records
from tejado.schemas import COMMUNITY_COLUMNS, LISTING_COLUMNS
from tejado.session import run_folder
from tejado.sources.files import is_dir
from tejado.sources.keyed_tables import KeyedTable
from tejado.sources.tables import read_table, table_path
from tejado.streaming import snapshots


def _stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder where files arrive, or one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not is_dir(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        # A single file is read through a one-file glob under its folder.
        reader = reader.option("basePath", parent)
        path = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def topic_mentions_stream(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Keep daily topic counts current as posts arrive; return the latest counts table.

    Every micro-batch is aggregated per (day, topic) and added to the
    previous snapshot; snapshots are versioned by batch id and a batch whose
    snapshot exists is skipped, so a restart never counts a row twice.  No
    watermark: late rows, however old, still count.
    """
    schema = spark.read.parquet(posts_path).schema
    table = f"{out_dir}/topic_mentions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.filter(F.col("published_at").isNotNull())
                  .select(F.to_date("published_at").alias("date"), F.explode(topics(F.col("extracted_keywords"))).alias("topic"))
                  .groupBy("date", "topic").agg(F.count(F.lit(1)).alias("mentions")))
        empty = spark.createDataFrame([], "date date, topic string, mentions bigint")
        prev = snapshots.read_latest(spark, table, empty, before=batch_id)
        merged = prev.unionByName(counts).groupBy("date", "topic").agg(F.sum("mentions").cast("bigint").alias("mentions"))
        snapshots.write_batch(spark, table, batch_id, lambda: merged)

    _run(_stream(spark, posts_path, schema, max_files), handle, checkpoint)
    return snapshots.read_latest(spark, table, spark.createDataFrame([], "date date, topic string, mentions bigint"))


def incremental_alerts(spark: SparkSession, listings_path: str, watch_lists: DataFrame, stored_alerts: DataFrame,
                       out_dir: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Raise keyword alerts on arriving listings, once ever per (keyword, listing); return all new alerts.

    The stream's state remembers every pair raised, so no batch reads
    earlier alerts again, and the file sink lists the files of each batch,
    so a repeated batch adds nothing.
    """
    listings = _stream(spark, listings_path, spark.read.parquet(listings_path).schema, max_files)
    alerts = operations.new_alerts(watch_lists, listings, stored_alerts)
    query = (alerts.dropDuplicates(["keyword", "property_id"]).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(f"{out_dir}/new_alerts"))
    query.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(f"{out_dir}/new_alerts")


def incremental_ingest(spark: SparkSession, records_path: str, feed_sources: DataFrame, stored_listings: DataFrame,
                       stored_posts: DataFrame, out_dir: str, checkpoint: str, as_of: datetime = DEFAULT_AS_OF,
                       max_files: int | None = None, buckets: int = 64) -> dict[str, DataFrame]:
    """Merge arriving feed records into the listing and post tables; return both as they are now.

    Each micro-batch runs the batch ingest (attach, route, normalise,
    first-wins dedupe) and upserts the result into the tables' touched
    buckets, so a later arrival updates an earlier one, as a rerun of the
    load does.
    """
    schema = spark.read.parquet(records_path).schema
    listings = KeyedTable(f"{out_dir}/listings", tuple(loads.LISTING_KEY), buckets)
    posts = KeyedTable(f"{out_dir}/community_content", tuple(loads.POST_KEY), buckets)
    stored_listings, stored_posts = stored_listings.select(*LISTING_COLUMNS), stored_posts.select(*COMMUNITY_COLUMNS)
    listings.create(stored_listings)
    posts.create(stored_posts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = sort_records(spark, batch, feed_sources, as_of, f"{out_dir}/arrived/{batch_id}-{uuid.uuid4().hex}")
        new_listings, new_posts = normalized_tables(records)
        # The keys of all arrived records name the buckets, so that the merge doesn't deduplicate whole records once more for them.
        listing_keys = records.filter("outcome = 'listing'").select(*[f"listing.{key}" for key in loads.LISTING_KEY])
        post_keys = records.filter("outcome = 'community'").select(*[f"post.{key}" for key in loads.POST_KEY])
        listings.merge(listing_keys, batch_id + 1, stored_listings.schema,
                       lambda rows, table: loads.listing_upsert(rows, new_listings, ingest.ORDER, table))
        posts.merge(post_keys, batch_id + 1, stored_posts.schema,
                    lambda rows, table: loads.community_load(rows, new_posts, as_of, table))

    _run(_stream(spark, records_path, schema, max_files), handle, checkpoint)
    return {"listings": listings.read(spark, stored_listings.schema),
            "community_content": posts.read(spark, stored_posts.schema)}


# Each job below keeps its tables and its checkpoint in ``out_dir``, and goes on from there when run again with the same folder.


def topic_mentions_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = out_dir or run_folder(spark, "topic_mentions_stream")
    return topic_mentions_stream(spark, table_path(tables_dir, "community_content"), folder, f"{folder}/checkpoint")


def incremental_alerts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = out_dir or run_folder(spark, "incremental_alerts")
    return incremental_alerts(spark, table_path(tables_dir, "listings"), read_table(spark, tables_dir, "watch_lists"),
                              read_table(spark, tables_dir, "monitoring_alerts"), folder, f"{folder}/checkpoint")


def incremental_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed records into the stored tables; return (table_name, row_count) of the result."""
    folder = out_dir or run_folder(spark, "incremental_ingest")
    out = incremental_ingest(spark, table_path(tables_dir, "feed_records"), read_table(spark, tables_dir, "feed_sources"),
                             read_table(spark, tables_dir, "listings"), read_table(spark, tables_dir, "community_content"),
                             folder, f"{folder}/checkpoint")
    return (out["listings"].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("listings").alias("table_name"), "row_count")
            .unionByName(out["community_content"].agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("community_content").alias("table_name"), "row_count")))
