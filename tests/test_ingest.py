"""Ingest operators checked against a plain-Python reading of the same records."""

import hashlib
import json

import pandas as pd
import pytest

from tejado.plans import ingest_jobs

COMMUNITY_TYPES = {"forum", "community", "social_forum", "social_group", "marketplace_qa", "qa",
                   "professional_social", "local_news", "government_housing", "social_discovery"}


def _load(tables_dir):
    recs = pd.read_parquet(f"{tables_dir}/feed_records.parquet")
    srcs = pd.read_parquet(f"{tables_dir}/feed_sources.parquet")
    return recs, srcs


def _parse(payload):
    try:
        v = json.loads(payload)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _key(row):
    if row["source_key"] is not None:
        return row["source_key"]
    return row["source_name"].lower().replace(" ", "_")


def _attached(tables_dir):
    recs, srcs = _load(tables_dir)
    entries = [dict(r, entry_key=_key(r)) for r in srcs.to_dict("records")]
    out = []
    for r in recs.to_dict("records"):
        fk = r["source_file"][:-5] if r["source_file"].endswith(".json") else r["source_file"]
        for e in entries:
            if e["entry_key"] == fk:
                out.append((r, e))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_raw_feed_scan(spark, tables_dir):
    recs, _ = _load(tables_dir)
    expected = []
    for r in recs.to_dict("records"):
        obj = _parse(r["payload"])
        fk = r["source_file"][:-5] if r["source_file"].endswith(".json") else r["source_file"]
        expected.append((r["record_id"], fk, r["drop_id"], r["item_pos"], obj is not None,
                         None if obj is None else len(obj)))
    got = [tuple(x) for x in ingest_jobs.raw_feed_scan_job(spark, tables_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_attach_and_route(spark, tables_dir):
    att = _attached(tables_dir)
    exp_attach = sorted((r["record_id"], e["entry_pos"], e["entry_key"], e["source_name"], e["source_type"])
                        for r, e in att)
    got = sorted(tuple(x) for x in ingest_jobs.attach_source_job(spark, tables_dir).collect())
    assert got == exp_attach
    exp_route = []
    for r, e in att:
        obj = _parse(r["payload"])
        if obj is None:
            continue
        community = e["source_type"] in COMMUNITY_TYPES or bool(obj.get("content_type"))
        exp_route.append((r["record_id"], e["entry_pos"], "community" if community else "listing"))
    got = sorted(tuple(x) for x in ingest_jobs.route_records_job(spark, tables_dir).collect())
    assert got == sorted(exp_route)


def _content_id(obj, key):
    own = obj.get("content_id") or obj.get("comment_id") or obj.get("discussion_id") or obj.get("post_id")
    if own:
        return str(own), True
    url = obj.get("source_url") or obj.get("thread_url") or obj.get("parent_url") or ""
    text = f"{key}|{url}|{obj.get('title', '')}|{obj.get('content', obj.get('body', ''))}"
    return f"{key}-{hashlib.sha256(text.encode('utf-8')).hexdigest()[:24]}", False


def test_fingerprint_and_dedupe(spark, tables_dir):
    rows = []
    for r, e in _attached(tables_dir):
        obj = _parse(r["payload"])
        if obj is None:
            continue
        community = e["source_type"] in COMMUNITY_TYPES or bool(obj.get("content_type"))
        if community:
            key, own = _content_id(obj, e["entry_key"])
        else:
            own = None
            key = str(obj.get("listing_id") or f"{e['source_name']}-{len(obj)}")
        rows.append(("community" if community else "listing", key, own, r, e))
    exp_fp = sorted((r["record_id"], e["entry_pos"], k, own) for b, k, own, r, e in rows if b == "community")
    got = sorted(tuple(x) for x in ingest_jobs.content_fingerprint_job(spark, tables_dir).collect())
    assert got == exp_fp
    seen = {}
    for b, k, _, r, e in sorted(rows, key=lambda x: (x[4]["entry_pos"], x[3]["drop_id"], x[3]["item_pos"])):
        seen.setdefault((b, k), (r["record_id"], e["entry_pos"]))
    exp = sorted((b, k, rid, pos) for (b, k), (rid, pos) in seen.items())
    got = sorted(tuple(x) for x in ingest_jobs.dedupe_first_job(spark, tables_dir).collect())
    assert got == exp


def _bad_text(value, whole):
    import re

    if not isinstance(value, str) or value == "":
        return False
    pattern = r"^\s*[+-]?\d+\s*$" if whole else r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
    return re.match(pattern, value) is None


def test_quarantine(spark, tables_dir):
    exp = {}
    for r, e in _attached(tables_dir):
        obj = _parse(r["payload"])
        if obj is None:
            exp[r["record_id"]] = (r["source_file"], "invalid_json")
            continue
        community = e["source_type"] in COMMUNITY_TYPES or bool(obj.get("content_type"))
        bad = any(_bad_text(obj.get(k), False) for k in ("price", "square_meters", "lot_meters")) or any(
            _bad_text(obj.get(k), True) for k in ("bedrooms", "bathrooms", "parking_spaces"))
        if not community and bad and r["record_id"] not in exp:
            exp[r["record_id"]] = (r["source_file"], "bad_number")
    got = {x.record_id: (x.source_file, x.reason) for x in ingest_jobs.feed_quarantine_job(spark, tables_dir).collect()}
    assert got == exp


def test_registry_load_rerun_is_stable(spark, sf001):
    a = sorted(map(tuple, ingest_jobs.registry_load_job(spark, sf001).collect()), key=str)
    b = sorted(map(tuple, ingest_jobs.registry_load_job(spark, sf001).collect()), key=str)
    assert a == b
    keys = [r[0] for r in a]
    assert len(keys) == len(set(keys))
