"""Changes of listing batches and the alerts of saved searches, against plain loops over the typed rows."""

import pytest

from tejado.operators.loads import type_listings
from tejado.plans import insight_jobs
from tejado.plans.common import DEFAULT_AS_OF
from tests.helpers import assert_same_rows

COMPARED = ("price", "listing_status", "title", "description", "legal_status")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def changes(spark, tables_dir):
    """(change, stored price, row) of the last row of each batch and listing."""
    stored = {(r.source_name, r.listing_id): r for r in spark.read.parquet(f"{tables_dir}/listings.parquet").collect()}
    last = {}
    typed = type_listings(spark.read.parquet(f"{tables_dir}/listing_batches.parquet"), DEFAULT_AS_OF)
    for r in sorted(typed.collect(), key=lambda r: r.row_seq):
        last[r.batch_id, r.source_name, r.listing_id] = r
    found = []
    for (_, *key), r in last.items():
        old = stored.get(tuple(key))
        change = "new" if not old else "changed" if any(old[c] != r[c] for c in COMPARED) else "unchanged"
        found.append((change, old and old.price, r))
    return found


def _meets(search, r):
    def same(wanted, value):
        return wanted is None or (value is not None and wanted.lower() == value.lower())

    bounded = search.min_price is not None or search.max_price is not None
    if search.deleted_at is not None or (bounded and r.price is None):
        return False
    return (same(search.state, r.state) and same(search.municipality, r.municipality)
            and same(search.property_type, r.property_type)
            and (search.min_price is None or r.price >= search.min_price)
            and (search.max_price is None or r.price <= search.max_price))


def test_listing_changes(spark, tables_dir, changes):
    expected = [(r.batch_id, r.source_name, r.listing_id, change, before, r.price) for change, before, r in changes]
    assert {c for c, *_ in changes} == {"new", "changed", "unchanged"}
    assert_same_rows(insight_jobs.listing_changes_job(spark, tables_dir).collect(), expected)


def test_new_listings_reach_the_searches_they_meet(spark, tables_dir, changes):
    searches = spark.read.parquet(f"{tables_dir}/saved_searches.parquet").collect()
    first = {}
    for change, _, r in sorted(changes, key=lambda c: c[2].batch_id):
        if change == "new":
            first.setdefault((r.source_name, r.listing_id), r)
    expected = [(s.search_id, s.user_id, *key, r.batch_id) for s in searches for key, r in first.items() if _meets(s, r)]
    assert expected
    assert_same_rows(insight_jobs.saved_search_matches_job(spark, tables_dir).collect(), expected)


def test_largest_price_drop_is_alerted(spark, tables_dir, changes):
    searches = spark.read.parquet(f"{tables_dir}/saved_searches.parquet").collect()
    drops = [(float((before - r.price) / before * 100), -r.batch_id, r) for change, before, r in changes
             if change == "changed" and before and before > 0 and r.price is not None and r.price < before]
    best = {}
    for s in searches:
        for percent, batch, r in drops:
            if s.price_drop_pct is not None and percent >= s.price_drop_pct and _meets(s, r):
                key = (s.search_id, s.user_id, r.source_name, r.listing_id)
                best[key] = max(best.get(key, (0.0, batch)), (percent, batch))
    expected = [(*key, -batch, percent) for key, (percent, batch) in best.items()]
    assert expected
    assert_same_rows(insight_jobs.price_drop_alerts_job(spark, tables_dir).collect(), expected)
