"""Feed and registry files in, hand-off files and JSON documents out.  All records are made up for the tests."""

import csv
import glob
import json

import pytest
from pyspark.sql import functions as F

from tejado.operators import market, quality
from tejado.plans import ingest_jobs, report_jobs
from tejado.schemas import COMMUNITY_FIELDS, LISTING_FIELDS, REGISTRY_FIELDS
from tejado.sources import files
from tejado.sources.feeds import read_feed_folder, read_registry
from tejado.sources.reports import read_csv, write_csv

AWKWARD = ' "Casa", con\nsalto\r\ny \\ñ, \'fin\' '


@pytest.fixture(scope="module")
def drop(tmp_path_factory):
    """A folder with two registry files and their feeds; one feed is cut off, one source has none."""
    root = tmp_path_factory.mktemp("drop")
    listing = [{"source_name": "Portal Uno", "source_type": "portal", "country": "MX", "status": "active"},
               {"source_name": "Sin Archivo", "source_type": "portal"}]
    forum = [{"source_name": "Foro", "source_key": "foro.mx", "source_type": "forum", "enabled": True,
              "content_types": ["questions"], "language": "es"},
             {"source_name": "Roto", "source_key": "roto", "source_type": "portal", "enabled": "yes"}]
    feeds = {
        "portal_uno.json": [{"listing_id": "a", "title": AWKWARD, "price": 10.5}, {"listing_id": "a", "title": "later"},
                            {"title": "no id"}, {"listing_id": "b", "price": "consultar"}, {"listing_id": 0, "title": None, "x": 1}],
        "foro.mx.json": {"post_id": 7, "body": "¿Qué tal?", "title": "Hola"},
        "unknown.json": [{"listing_id": "z"}],
    }
    (root / "raw").mkdir()
    for name, content in {"l.json": listing, "c.json": forum, **{f"raw/{k}": v for k, v in feeds.items()}}.items():
        (root / name).write_text(json.dumps(content, ensure_ascii=False), encoding="utf-8")
    (root / "raw" / "roto.json").write_text('[{"listing_id": "q"}, {"listing', encoding="utf-8")
    return root


def test_registry_files_keep_their_order_and_raw_values(spark, drop):
    files = {"missing": f"{drop}/none.json", "listing": f"{drop}/l.json", "community": f"{drop}/c.json"}
    got = read_registry(spark, files).orderBy("entry_pos").collect()
    assert [(r.entry_pos, r.source_name, r.registry_file, r.enabled, r.content_types) for r in got] == [
        (0, "Portal Uno", "listing", None, None), (1, "Sin Archivo", "listing", None, None),
        (2, "Foro", "community", "true", ["questions"]), (3, "Roto", "community", "yes", None)]
    assert read_registry(spark, {"a": f"{drop}/none.json"}).collect() == []


def test_feed_files_hold_lists_or_one_record(spark, drop):
    got = read_feed_folder(spark, f"{drop}/raw")
    assert {(r.source_file, r.item_pos, r.n) for r in got.select("source_file", "item_pos", F.size(F.map_keys("obj")).alias("n")).collect()} == {
        ("portal_uno.json", 0, 3), ("portal_uno.json", 1, 2), ("portal_uno.json", 2, 1), ("portal_uno.json", 3, 2),
        ("portal_uno.json", 4, 3), ("foro.mx.json", 0, 3), ("unknown.json", 0, 1), ("roto.json", 0, None)}
    assert read_feed_folder(spark, f"{drop}/nothing").collect() == []


def test_file_ingest_writes_hand_off_files_that_read_back(spark, drop, tmp_path):
    out = f"{tmp_path}/out"
    got = ingest_jobs.file_ingest_job(spark, {"listing": f"{drop}/l.json", "community": f"{drop}/c.json"}, f"{drop}/raw", out_dir=out)
    assert sorted(map(tuple, got.collect())) == sorted([
        ("source_configs", "Portal Uno", "portal_uno", ""), ("source_configs", "Sin Archivo", "sin_archivo", ""),
        ("source_configs", "Foro", "foro.mx", ""), ("source_configs", "Roto", "roto", ""),
        ("properties", "Portal Uno", "a", AWKWARD), ("properties", "Portal Uno", "Portal Uno-1", "no id"),
        ("properties", "Portal Uno", "Portal Uno-3", ""), ("community_content", "Foro", "7", "Hola")])
    assert {tuple(r) for r in spark.read.parquet(f"{out}/feed_quarantine").select("source_file", "reason").collect()} == {
        ("roto.json", "invalid_json"), ("portal_uno.json", "bad_number")}


def test_hand_off_files_have_their_header_without_rows(spark, tmp_path):
    got = ingest_jobs.file_ingest_job(spark, {"listing": f"{tmp_path}/none"}, f"{tmp_path}/none", out_dir=f"{tmp_path}/out")
    assert got.collect() == []
    for name, columns in (("properties", LISTING_FIELDS), ("community_content", COMMUNITY_FIELDS), ("source_configs", REGISTRY_FIELDS)):
        parts = glob.glob(f"{tmp_path}/out/{name}.csv/part-*")
        with open(parts[0], encoding="utf-8", newline="") as file:
            assert next(csv.reader(file)) == columns
    assert [len(LISTING_FIELDS), len(COMMUNITY_FIELDS), len(REGISTRY_FIELDS)] == [26, 33, 27]


def test_csv_keeps_values_and_reads_absent_files_as_empty(spark, tmp_path):
    values = [AWKWARD, "", None, '"', "a,b", " x", "\r", "\\", "\\\""]
    path = f"{tmp_path}/t.csv"
    write_csv(spark.createDataFrame(list(enumerate(values)), "n int, v string"), path)
    got = {int(r.n): (r.v, r.more) for r in read_csv(spark, path, ["v", "n", "more"]).collect()}
    assert got == {i: (v or "", "") for i, v in enumerate(values)}
    (tmp_path / "empty.csv").write_text("")
    assert read_csv(spark, f"{tmp_path}/empty.csv", ["a"]).collect() == read_csv(spark, f"{tmp_path}/none.csv", ["a"]).collect() == []


@pytest.fixture(scope="module")
def broken_lines(spark, sf0001, tmp_path_factory):
    """The sample tables with a line break in every post's title and text."""
    folder = str(tmp_path_factory.mktemp("tables"))
    posts = spark.read.parquet(f"{sf0001}/community_content.parquet")
    posts.withColumns({c: F.concat(c, F.lit('\n"é", ')) for c in ("title", "content")}).write.parquet(f"{folder}/community_content.parquet")
    for name in ("listings", "export_history"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder, posts.count()


@pytest.mark.parametrize("format_name", ["csv", "json"])
def test_report_counts_records_and_not_lines(spark, broken_lines, tmp_path, format_name):
    tables, posts = broken_lines
    got = {r.report: r.rows for r in report_jobs.analytics_export_job(spark, tables, format_name, out_dir=f"{tmp_path}/out").collect()}
    assert got["discussions"] == got["raw_data"] == posts and got["executive_summary"] == 7 and got["trending_questions"] == 5


def test_json_report_is_one_document(spark, broken_lines, tmp_path):
    tables, posts = broken_lines
    got = report_jobs.report_json_job(spark, tables, {"search": "é", "colour": "ñ"}, out_dir=f"{tmp_path}/all")
    text = (tmp_path / "all" / "community-report.json").read_text(encoding="utf-8")
    document = json.loads(text)
    assert document["filters"] == {"search": "é", "colour": "ñ"} and "ñ" in text and list(document) == ["filters", "data"]
    assert {s: len(rows) for s, rows in document["data"].items()} == {r.section: r.records for r in got.collect()}
    assert len(document["data"]["Discussions"]) == posts and len(document["data"]["Trending Questions"]) == 5
    assert all("growth_percent" in topic for topic in document["data"]["Topics"])
    none = report_jobs.report_json_job(spark, tables, {"location": "nowhere"}, out_dir=f"{tmp_path}/none")
    assert {r.section: r.records for r in none.collect()}["Discussions"] == 0
    log = spark.read.parquet(f"{tmp_path}/all/export_history").orderBy(F.desc("id")).first()
    assert (log.format, log.filename, json.loads(log.filters)) == ("json", "community-report.json", document["filters"])


def test_lists_of_a_long_document_are_counted_in_parts(spark, tmp_path):
    table = lambda n: spark.range(n).select(F.to_json(F.struct("id", F.lit('],\n"Sources": [{').alias("text"))))
    sizes = {"Topics": 700, "Sources": 0, "Trends": 1, "Discussions": 900}
    pieces = ["{"]
    for at, (name, n) in enumerate(sizes.items()):
        pieces += [f'{"," if at else ""}\n"{name}": [', table(n), "]"]
    files.write_json_document(spark, f"{tmp_path}/long.json", [*pieces, "}\n"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        counts = files.count_listed_items(spark, f"{tmp_path}/long.json")
        assert {r.list: r["items"] for r in counts.collect()} == sizes
        assert spark.read.text(f"{tmp_path}/long.json").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_cleanup_detaches_alerts_and_drops_notes_of_gone_listings(spark):
    listings = spark.createDataFrame([(1,), (2,)], "id long")
    notes = spark.createDataFrame([(10, 1), (11, 3), (12, 2)], "id long, property_id long")
    alerts = spark.createDataFrame([(20, 1, "k"), (21, 3, "k"), (22, None, "k"), (23, None, None)], "id long, property_id long, keyword string")
    kept, detached = quality.referential_cleanup(listings, notes, alerts)
    assert sorted(map(tuple, kept.select("id", "property_id").collect())) == [(10, 1), (12, 2)]
    assert sorted((r.id, r.property_id, r.keyword) for r in detached.collect()) == [
        (20, 1, "k"), (21, None, "k"), (22, None, "k"), (23, None, None)]


@pytest.mark.parametrize("prices,median", [([], None), ([None], None), ([5], 5.0), ([1, 1, 1, 9], 1.0), ([3, 1, 2, 10], 2.5), ([4, None, 4, 7, 7], 5.5)])
def test_median_price_counts_each_row(spark, prices, median):
    rows = [(i, p, "", "s", "t", "x") for i, p in enumerate(prices)]
    table = spark.createDataFrame(rows, "id long, price int, legal_status string, state string, property_type string, source_name string")
    got = market.listing_summary(table.withColumn("price", F.col("price").cast("decimal(18,2)"))).collect()
    assert [tuple(r) for r in got] == [(len(prices), len(prices), median)]
