"""Find near-duplicate documents by min-max hashing and confirm every link on full shingle sets.

Each of 64 permutations gives two signature values, its smallest and its
largest hash, so 128 values cost 64 passes.  Bands of four values make
buckets; two documents that share 75% of their shingles miss all 32 bands
five times in a million.

Equal shingle sets are one class and only its smallest document goes on.
Each bucket's members are compared with its smallest member first, which
joins most groups.  Where a bucket still holds several groups, all its
documents outside the largest one are compared with every other inside the
task, in blocks of bounded size; only confirmed links leave it.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejado.llm.common import join_side, stored, with_library
from tejado.llm.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
PERMUTATIONS = 64
BAND_ROWS = 4
PORTION_SHINGLES = 150_000
# Shingles of one side of a block of documents that a task compares with one another.
BLOCK_SHINGLES = 1_000_000
SEED = 20_260
# Base of the polynomial over a run's bytes, and its inverse among 64-bit numbers.
BASE = 0x5DEECE66D
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """One-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words; of the whole sequence if it is shorter.

    A run's hash is a polynomial over its bytes, so all runs of a text come
    from one running sum.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(len(codes), BASE, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers, dtype=np.uint64)])
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(SHINGLE_WORDS, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    # Dividing by the power at its start makes a run's hash the same wherever it stands.
    back = np.cumprod(np.full(len(codes), BASE_INVERSE, np.uint64))
    runs = (sums[ends] - sums[starts]) * back[starts]
    return np.unique(_mixed(runs + ends.astype(np.uint64) - starts.astype(np.uint64)))


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """Band hashes of non-empty sets, one row each."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = np.random.default_rng(SEED).integers(1, 1 << 63, PERMUTATIONS, np.uint64) | np.uint64(1)
    signature = []
    for factor in factors:
        hashes = flat * factor
        signature += [np.minimum.reduceat(hashes, starts), np.maximum.reduceat(hashes, starts)]
    bands = []
    for first in range(0, len(signature), BAND_ROWS):
        band = np.full(len(sets), first, np.uint64)
        for value in signature[first:first + BAND_ROWS]:
            band = _mixed(band ^ value)
        bands.append(band)
    return np.stack(bands, axis=1).view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows(ids: list, sets: list[np.ndarray]) -> pd.DataFrame:
        full = [s for s in sets if len(s)]
        bands = iter(_bands(full)) if full else iter(())
        return pd.DataFrame({
            "id": pd.array(ids, "Int64"), "n": [len(s) for s in sets],
            "content": [int(_mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
            "bands": [next(bands) if len(s) else None for s in sets]})

    for batch in batches:
        ids, sets, size = [], [], 0
        for key, text in zip(batch["id"], batch["text"]):
            if size > PORTION_SHINGLES:
                yield rows(ids, sets)
                ids, sets, size = [], [], 0
            ids.append(None if pd.isna(key) else int(key))
            sets.append(shingle_set(text))
            size += len(sets[-1])
        if ids:
            yield rows(ids, sets)


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t).tobytes() for t in batch["text"]]})


def shared_shingles(a: pd.Series, b: pd.Series) -> pd.Series:
    """Size of the intersection of two packed sets."""
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True))
                      for x, y in zip(a, b)], dtype="int64")


def _links_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Confirmed links between different groups of a block, one for each pair of groups and document."""
    block = block.drop_duplicates("id")
    ids, groups = block["id"].to_numpy(), np.unique(block["component"], return_inverse=True)[1]
    sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    terms = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    present = np.zeros(terms.max() + 1, np.int32)
    links = []
    for i in np.flatnonzero(groups != np.bincount(groups).argmax()):
        own = terms[starts[i]:starts[i] + sizes[i]]
        present[own] = 1
        common = np.add.reduceat(present[terms], starts)
        present[own] = 0
        near = np.flatnonzero((100 * common >= MIN_PERCENT * (sizes + sizes[i] - common)) & (groups != groups[i]))
        links += [(ids[i], ids[j]) for j in near[np.unique(groups[near], return_index=True)[1]]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles share at least 75% of their union.

    Words are separated by ASCII white space and A-Z are lower-cased.
    Returns, stored, ``id, n_shingles, component`` (smallest id reachable
    over links, its own included) and ``kept`` (it is that id).

    Null, empty and blank texts have no shingles and no links.  A row with a
    null id is never linked and is kept.  Rows that repeat an id are one
    document.  An empty table gives an empty one.
    """
    with_library(docs.sparkSession)
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text].alias("text"))
    sketches = stored(texts.mapInPandas(_sketch, "id long, n long, content long, bands array<long>"), "near_dedup")
    linked = sketches.filter("n > 0 and id is not null")
    classes = linked.groupBy("content", "n").agg(F.min("id").alias("class"))
    classed = stored(linked.join(classes, ["content", "n"]), "near_dedup")
    buckets = (classed.filter("id = class").select("id", "n", F.posexplode("bands").alias("band", "hash"))
               .select("id", "n", F.xxhash64("band", "hash").alias("bucket")))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last"),
                                           F.count(F.lit(1)).alias("members")).filter("hub < last")
    members = stored(buckets.join(shared.drop("last"), "bucket"), "near_dedup")
    wanted = stored(members.select("id").distinct(), "near_dedup")
    sets = stored(texts.join(join_side(wanted, 16), "id", "left_semi")
                  .mapInPandas(_full_sets, "id long, shingles binary"), "near_dedup")

    size = members.groupBy("id").agg(F.first("n").alias("n"))
    pairs = (members.filter("id <> hub").select("id", "n", "hub").distinct()
             .join(size.select(F.col("id").alias("hub"), F.col("n").alias("hub_n")), "hub")
             .filter(f"100 * least(n, hub_n) >= {MIN_PERCENT} * greatest(n, hub_n)"))
    common = F.pandas_udf(shared_shingles, "long")
    compared = (pairs.join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
                .join(sets, "id")
                .select("id", "hub", "n", "hub_n", common("shingles", "hub_shingles").alias("common")))
    links = stored(compared.filter(f"100 * common >= {MIN_PERCENT} * (n + hub_n - common)")
                   .select(F.col("id").alias("a"), F.col("hub").alias("b")), "near_dedup")
    more = stored(_remaining_links(members, sets, connected_components(links)), "near_dedup")
    copies = classed.filter("id <> class").select(F.col("id").alias("a"), F.col("class").alias("b"))
    groups = connected_components(links.unionByName(more).unionByName(copies)) if more.head(1) else \
        connected_components(links.unionByName(copies))
    found = sketches.select("id", F.col("n").alias("n_shingles")).join(
        groups.select(F.col("node").alias("id"), "component"), "id", "left")
    return stored(found.select("id", "n_shingles", F.coalesce("component", "id").alias("component"),
                               F.col("component").isNull().alias("kept")), "near_dedup")


def _remaining_links(members: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between the groups that still share a bucket of three or more documents."""
    labelled = (members.filter("members > 2").select("bucket", "id", "n")
                .join(groups.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    mixed = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.sum("n").alias("total"))
             .filter("low < high")
             .select("bucket", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    open_rows = labelled.join(mixed, "bucket")
    # A large bucket is cut into blocks, and every two blocks meet in one task.
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = open_rows.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (placed.select("bucket", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"),
                          "id", "component").join(sets, "id")
            .groupBy("bucket", "i", "j").applyInPandas(_links_in_block, "a long, b long").distinct())


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` that are the first of their group of near duplicates, with their columns as they are."""
    dropped = stored(near_duplicates(docs, id_column, text).filter("not kept").select("id").distinct(), "near_dedup")
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_column].alias("id"))
    return packed.join(join_side(dropped, 16), "id", "left_anti").select("row.*")
