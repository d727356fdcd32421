"""Ingest and load jobs over the feed, registry and hand-off tables."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.functions.text import registry_key
from tejado.operators import ingest, loads, quality
from tejado.operators.merge import assign_ids
from tejado.plans.common import DEFAULT_AS_OF, write_outputs
from tejado.schemas import COMMUNITY_COLUMNS, COMMUNITY_FIELDS, LISTING_COLUMNS, LISTING_FIELDS, REGISTRY_FIELDS
from tejado.session import run_folder
from tejado.sources.feeds import read_feed_folder, read_registry
from tejado.sources.reports import read_csv, write_csv
from tejado.sources.tables import read_table, write_table


def _feeds(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_records"), read_table(spark, tables_dir, "feed_sources")


def raw_feed_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.raw_feed_scan(read_table(spark, tables_dir, "feed_records"))


def attach_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.attach_source(*_feeds(spark, tables_dir))


def route_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.route_records(*_feeds(spark, tables_dir))


def content_fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.content_fingerprint(*_feeds(spark, tables_dir))


def dedupe_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.dedupe_first(*_feeds(spark, tables_dir))


def feed_quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantined feed records apart and return them."""
    q = ingest.feed_quarantine(*_feeds(spark, tables_dir))
    paths = write_outputs(spark, "feed_quarantine", {"feed_quarantine": q}, out_dir)
    return spark.read.parquet(paths["feed_quarantine"])


def normalize_listings_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return ingest.normalize_listings(*_feeds(spark, tables_dir), as_of)


def normalize_community_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return ingest.normalize_community(*_feeds(spark, tables_dir), as_of)


def normalized_tables(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicated listings and posts of the sorted records."""
    listings = records.filter("outcome = 'listing'").select(*ingest.ORDER, "listing.*")
    posts = records.filter("outcome = 'community'").select(*ingest.ORDER, "post.*")
    return ingest.dedupe_normalized(listings, "listing_id"), ingest.dedupe_normalized(posts, "content_id")


def ingested_tables(records: DataFrame, feed_sources: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """The outputs of one ingest (listings, posts, registry and quarantine) from the sorted records."""
    zero = feed_sources.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("_start"))
    listings, posts = normalized_tables(records)
    posts = posts.withColumn("created_at", F.lit(as_of).cast("timestamp_ntz"))
    return {
        "properties": assign_ids(listings, zero, ingest.ORDER).select(*LISTING_COLUMNS),
        "community_content": assign_ids(posts, zero, ingest.ORDER).select(*COMMUNITY_COLUMNS),
        "source_registry": loads.registry_load(feed_sources),
        "feed_quarantine": ingest.quarantined(records),
    }


def sort_records(spark: SparkSession, feed_records: DataFrame, feed_sources: DataFrame, as_of: datetime,
                 folder: str) -> DataFrame:
    """Write all records with their normalised fields once, split by outcome; each output then reads only its part."""
    path = f"{folder}/sorted_records"
    sorted_records = ingest.sorted_records(feed_records, feed_sources, as_of)
    write_table(sorted_records, path, partition_by=["outcome"])
    return spark.read.schema(sorted_records.schema).parquet(path)


def feed_ingest_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Whole ingest; writes the tables and returns (table_name, path, row_count) of each."""
    records, sources = _feeds(spark, tables_dir)
    folder = out_dir or run_folder(spark, "feed_ingest")
    tables = ingested_tables(sort_records(spark, records, sources, as_of, folder), sources, as_of)
    paths = write_outputs(spark, "feed_ingest", tables, folder)
    parts = [spark.read.schema(tables[n].schema).parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.lit(p).alias("path"), "row_count") for n, p in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def file_ingest_job(spark: SparkSession, registry_files: dict[str, str], feed_folder: str,
                    as_of: datetime = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Ingest registry and feed files into the three CSV hand-off files, and list the rows read back from them.

    Writes ``source_configs.csv``, ``properties.csv`` and
    ``community_content.csv``, each a folder of parts with headers, and sets
    unreadable records apart.  Returns ``file, source_name, record_key,
    title`` of every data row.
    """
    folder = out_dir or run_folder(spark, "file_ingest")
    sources = read_registry(spark, registry_files)
    records = sort_records(spark, read_feed_folder(spark, feed_folder), sources, as_of, folder)
    listings, posts = normalized_tables(records)
    lists = {c: F.coalesce(c, F.array().cast("array<string>")) for c in ("content_types", "geographic_scope")}
    entries = sources.withColumns({"source_key": registry_key(F.col("source_key"), F.col("source_name")), **lists})
    files = {"source_configs": (entries, REGISTRY_FIELDS, "source_key"), "properties": (listings, LISTING_FIELDS, "listing_id"),
             "community_content": (posts, COMMUNITY_FIELDS, "content_id")}
    write_table(ingest.quarantined(records), f"{folder}/feed_quarantine")
    rows = []
    for name, (table, columns, key) in files.items():
        write_csv(table.select(*columns), f"{folder}/{name}.csv")
        title = F.lit("") if name == "source_configs" else F.col("title")
        rows.append(read_csv(spark, f"{folder}/{name}.csv", columns).select(
            F.lit(name).alias("file"), "source_name", F.col(key).alias("record_key"), title.alias("title")))
    return reduce(DataFrame.unionByName, rows)


def registry_load_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    reg = loads.registry_load(read_table(spark, tables_dir, "feed_sources"))
    paths = write_outputs(spark, "registry_load", {"source_registry": reg}, out_dir)
    return spark.read.parquet(paths["source_registry"])


def type_listings_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Typed hand-off rows; rows with unreadable numbers are written apart with the failing columns."""
    batch = read_table(spark, tables_dir, "listing_batches")
    write_outputs(spark, "type_listings", {"listing_batch_quarantine": loads.listing_batch_quarantine(batch, as_of)},
                  out_dir)
    return loads.type_listings(batch, as_of)


def listing_load_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Upsert every listing batch into the stored listings; write and return the new snapshot."""
    stored = read_table(spark, tables_dir, "listings")
    batch = read_table(spark, tables_dir, "listing_batches")
    tables = {"listings": loads.listing_load(stored, batch, as_of),
              "listing_batch_quarantine": loads.listing_batch_quarantine(batch, as_of)}
    paths = write_outputs(spark, "listing_load", tables, out_dir)
    return spark.read.parquet(paths["listings"])


def type_community_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Deduplicated post rows of the feeds in stored post types, ready to load."""
    posts = ingest.dedupe_normalized(ingest.normalize_community(*_feeds(spark, tables_dir), as_of), "content_id")
    return posts.select("record_id", *[c for c in COMMUNITY_COLUMNS if c not in ("id", "created_at")])


def community_load_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Upsert the feeds' posts into stored community content; write and return the snapshot."""
    posts = ingest.dedupe_normalized(ingest.normalize_community(*_feeds(spark, tables_dir), as_of), "content_id")
    merged = loads.community_load(read_table(spark, tables_dir, "community_content"), posts, as_of)
    paths = write_outputs(spark, "community_load", {"community_content": merged}, out_dir)
    return spark.read.parquet(paths["community_content"])


def kpi_load_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    subs = read_table(spark, tables_dir, "kpi_submissions")
    paths = write_outputs(spark, "kpi_load", {"kpi_entries": loads.kpi_load(subs),
                                              "kpi_rejected": loads.kpi_rejects(subs)}, out_dir)
    return spark.read.parquet(paths["kpi_entries"])


def followups_append_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    f = read_table(spark, tables_dir, "property_followups")
    l = read_table(spark, tables_dir, "listings")
    paths = write_outputs(spark, "followups_append", {"property_followups": loads.followups_append(f, l),
                                                      "followups_rejected": loads.followups_rejected(f, l)}, out_dir)
    return spark.read.parquet(paths["property_followups"])


def contacts_append_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    c = read_table(spark, tables_dir, "alliance_contacts")
    paths = write_outputs(spark, "contacts_append", {"alliance_contacts": loads.contacts_append(c),
                                                     "contacts_rejected": loads.contacts_rejected(c)}, out_dir)
    return spark.read.parquet(paths["alliance_contacts"])


def ingest_health_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each source's deliveries and the registry with its crawl fields brought up to date; return the deliveries."""
    records, sources = _feeds(spark, tables_dir)
    folder = out_dir or run_folder(spark, "ingest_health")
    write_table(quality.ingest_health(records, sources), f"{folder}/ingest_health")
    health = spark.read.parquet(f"{folder}/ingest_health")
    write_table(quality.with_crawl_fields(sources, health), f"{folder}/feed_sources")
    return health


def referential_cleanup_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    kept, detached = quality.referential_cleanup(read_table(spark, tables_dir, "listings"),
                                                 read_table(spark, tables_dir, "property_followups"),
                                                 read_table(spark, tables_dir, "monitoring_alerts"))
    paths = write_outputs(spark, "referential_cleanup", {"property_followups": kept, "monitoring_alerts": detached},
                          out_dir)
    return quality.cleanup_summary(spark.read.parquet(paths["property_followups"]),
                                   spark.read.parquet(paths["monitoring_alerts"]))


def contract_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.contract_validation(read_table(spark, tables_dir, "listings"))


def table_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_counts(read_table(spark, tables_dir, "listings"),
                                read_table(spark, tables_dir, "community_content"),
                                read_table(spark, tables_dir, "feed_sources"))


def post_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.post_validation(read_table(spark, tables_dir, "community_content"),
                                   read_table(spark, tables_dir, "feed_sources"))
