"""Find nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every vector is placed in a
leaf.  A query opens the tree's branches nearest first, from a priority
queue, and so lists leaves in the order in which they promise neighbours.
How many leaves it visits is calibrated: the number is widened until queries
on the sample find the wanted share of their true neighbours.  Neighbouring
leaves form regions of bounded size.  A query goes once to each region that
holds leaves of its list, is compared with those leaves, and leaves the task
with its nearest rows of the whole region, where cosines are exact.

Of equal vectors only the smallest ids can be among a query's nearest, so a
vector that fills much of the table is a handful of rows in the search.
"""

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejado.llm.common import join_side, stored, with_library

SAMPLE_ROWS = 20_000
LEAF_ROWS = 400
BRANCHES = 8
# Vectors of a region, and queries that meet them in one task.
REGION_ROWS = 20_000
QUERY_ROWS = 20_000
CALIBRATION_QUERIES = 300
TARGET_RECALL = 0.97
SEED = 7


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class MeansTree:
    """Nested k-means centres: ``children[node]`` are nodes, ``leaf[node]`` a leaf number or -1."""

    def __init__(self, sample: np.ndarray, leaf_rows: float):
        self.centres, self.children, self.leaf, self.leaves = [sample.mean(0)], [[]], [-1], 0
        random = np.random.default_rng(SEED)
        waiting = [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            groups = self.split(rows, random) if len(rows) > leaf_rows else [rows]
            if len(groups) < 2:
                self.leaf[node], self.leaves = self.leaves, self.leaves + 1
                continue
            for group in groups:
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), group))
                self.centres.append(group.mean(0))
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    @staticmethod
    def split(rows: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
        centres = rows[random.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
        for _ in range(10):
            nearest = (rows @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            centres = np.array([rows[nearest == k].mean(0) for k in np.unique(nearest)])
        nearest = (rows @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        return [rows[nearest == k] for k in np.unique(nearest)]

    def distances(self, nodes: list[int], vector: np.ndarray) -> np.ndarray:
        return ((self.centres[nodes] - vector) ** 2).sum(1)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector, by the nearest centre at each level."""
        at, moving = np.zeros(len(vectors), int), np.arange(len(vectors))
        while len(moving):
            for node in np.unique(at[moving]):
                rows, nodes = moving[at[moving] == node], self.children[node]
                if nodes:
                    centres = self.centres[nodes]
                    at[rows] = np.array(nodes)[(vectors[rows] @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)]
            moving = moving[[bool(self.children[n]) for n in at[moving]]]
        return np.array(self.leaf)[at]

    def best_bins(self, vector: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves, always opening the nearest branch seen so far."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < visits:
            _, node = heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
            elif self.children[node]:
                for distance, child in zip(self.distances(self.children[node], vector), self.children[node]):
                    heappush(queue, (float(distance), child))
        return found

    def calibrated_visits(self, sample: np.ndarray, k: int) -> int:
        """Leaves to visit so that sample queries find ``TARGET_RECALL`` of their true neighbours."""
        queries = np.arange(0, len(sample), max(1, len(sample) // CALIBRATION_QUERIES))
        leaves, needed = self.place(sample), []
        for query in queries:
            scores = sample @ sample[query]
            scores[query] = -np.inf
            order = {leaf: i + 1 for i, leaf in enumerate(self.best_bins(sample[query], self.leaves))}
            needed += [order[leaf] for leaf in leaves[np.argsort(-scores)[:min(k, len(sample) - 1)]]]
        return int(np.ceil(np.quantile(needed, TARGET_RECALL))) if needed else 1


def leaf_regions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First region of each leaf and the number of regions it fills, from its rows.

    Leaves are numbered branch by branch, so leaves with near numbers lie
    near each other.  Small ones share a region; a larger one than a region
    has several of its own.
    """
    first, parts, region, used = np.zeros(len(rows), int), np.ones(len(rows), int), 0, 0
    for leaf, size in enumerate(rows):
        if used and used + size > REGION_ROWS:
            region, used = region + 1, 0
        first[leaf], parts[leaf] = region, max(1, -(-size // REGION_ROWS))
        region, used = (region + parts[leaf], 0) if parts[leaf] > 1 else (region, used + size)
    return first, parts


def _search_region(k: int):
    """Compare queries with the leaves they visit in one region and keep the ``k`` nearest rows of each."""
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"group": [], "id": [], "score": []}).astype({"group": "int64", "id": "int64"})
        rows = rows.sort_values(["leaf", "id"])
        vectors, ids = np.stack(rows["vector"]).astype(float), rows["id"].to_numpy()
        wanted, groups = np.stack(queries["vector"]).astype(float), queries["group"].to_numpy()
        lengths, wanted_lengths = np.sqrt((vectors ** 2).sum(1)), np.sqrt((wanted ** 2).sum(1))
        near, directions = vectors / lengths[:, None], wanted / wanted_lengths[:, None]
        visited = np.concatenate(queries["leaves"].to_list())
        visitors = np.repeat(np.arange(len(queries)), queries["leaves"].map(len))[np.argsort(visited, kind="stable")]
        visited.sort()
        leaves, starts = np.unique(rows["leaf"], return_index=True)
        best, hits = np.full((len(queries), k), -2.0), []
        for leaf, start, end in zip(leaves, starts, [*starts[1:], len(rows)]):
            here = visitors[slice(*np.searchsorted(visited, [leaf, leaf + 1]))]
            for asking in np.array_split(here, len(here) // 1024 + 1) if len(here) else []:
                cosines = directions[asking] @ near[start:end].T
                best[asking] = np.partition(np.hstack([best[asking], cosines]), -k, axis=1)[:, -k:]
                query, row = np.nonzero(cosines >= best[asking].min(1)[:, None] - 1e-9)
                hits.append((asking[query], row + start, cosines[query, row]))
        if not hits:
            return search(queries[:0], rows)
        query, row, cosine = map(np.concatenate, zip(*hits))
        close = cosine >= best.min(1)[query] - 1e-9
        query, row = query[close], row[close]
        # The score itself doesn't depend on how rows were dealt to regions.
        score = np.concatenate([(vectors[r] * wanted[q]).sum(1) / (lengths[r] * wanted_lengths[q]) for q, r in zip(
            np.array_split(query, len(query) // 10_000 + 1), np.array_split(row, len(row) // 10_000 + 1))])
        found = pd.DataFrame({"group": groups[query], "id": ids[row], "score": score})
        return found.sort_values(["group", "score", "id"], ascending=[True, False, True]).groupby("group").head(k)
    return search


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` (a condition on ``id``) holds.

    Returns ``query_id, rank`` (from 1), ``id, score`` (cosine in double
    precision), nearest first, ties to the smaller id.  Vectors that are
    null, empty, zero or hold null or non-finite components take no part,
    nor do rows with a null id or with fewer components than most.  Rows that
    repeat an id count once.  An empty table gives an empty one.
    """
    spark = with_library(vectors.sparkSession)
    read = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("vector"))
    usable = (F.col("id").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = read.filter(F.coalesce(usable, F.lit(False)))
    width = rows.groupBy(F.size("vector").alias("w")).count().orderBy(F.desc("count"), "w").first()
    rows = rows.filter(F.size("vector") == (width[0] if width else 0)).withColumn("group", F.xxhash64("vector"))
    # A query may itself be among the smallest ids, so one more than k is kept.
    order = Window.partitionBy("group").orderBy("id")
    kept = stored(rows.dropDuplicates(["id"]).withColumn("place", F.row_number().over(order))
                  .filter(F.col("place") <= k + 1), "neighbours")
    distinct = kept.filter("place = 1")
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    sample = unit(np.array(distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
                           ["vector"].to_pylist(), float))
    tree = MeansTree(sample, max(2 * BRANCHES, LEAF_ROWS * len(sample) / total))
    visits = tree.calibrated_visits(sample, k)
    shared = spark.sparkContext.broadcast(tree)

    def leaf_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.place(unit(np.stack(batch))) if len(batch) else [], dtype="int32")

    placed = stored(kept.select("id", "vector", F.pandas_udf(leaf_of, "int")("vector").alias("leaf")), "neighbours")
    # The tree has no more leaves than the sample has rows.
    sizes = np.zeros(tree.leaves, int)
    for leaf, size in placed.groupBy("leaf").count().collect():
        sizes[leaf] = size
    first, parts = leaf_regions(sizes)

    def regions_for(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for group, vector in zip(batch["group"], batch["vector"]):
                leaves = np.sort(shared.value.best_bins(unit(vector[None])[0], visits))
                for region in np.unique(first[leaves]):
                    own = leaves[first[leaves] == region]
                    out += [(group, vector, region + part, own) for part in range(parts[own[0]])]
            yield pd.DataFrame(out, columns=["group", "vector", "region", "leaves"])

    asked = stored(rows.filter(is_query(F.col("id"))).select("id", "group").distinct(), "neighbours")
    wanted = distinct.join(join_side(asked.select("group").distinct(), 16), "group", "left_semi").select("group", "vector")
    visiting = stored(wanted.mapInPandas(
        regions_for, "group long, vector array<double>, region int, leaves array<int>"), "neighbours")
    # Where more queries visit a region than a task holds, its rows go to several tasks.
    turns = stored(visiting.groupBy("region").agg(
        F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("turns")), "neighbours")
    side = join_side(turns, 16)
    places = spark.createDataFrame([(i, int(f), int(p)) for i, (f, p) in enumerate(zip(first, parts))],
                                   "leaf int, first int, parts int")
    dealt = (placed.join(F.broadcast(places), "leaf")
             .withColumn("region", F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .join(side, "region").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
             .select("region", "turn", "leaf", "id", "vector"))
    asking = visiting.join(side, "region").withColumn("turn", F.pmod(F.xxhash64("group"), F.col("turns")).cast("int"))
    near = (asking.select("region", "turn", "group", "vector", "leaves").groupBy("region", "turn")
            .cogroup(dealt.groupBy("region", "turn"))
            .applyInPandas(_search_region(k + 1), "group long, id long, score double"))
    best = Window.partitionBy("group").orderBy(F.desc("score"), "id")
    top = stored(near.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n"), "neighbours")
    found = (asked.withColumnRenamed("id", "query_id").join(top.groupBy("group").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))).alias("near")), "group")
        .select("query_id", F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k).alias("near")))
    return (found.select("query_id", F.posexplode("near").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.id", (-F.col("hit.s")).alias("score")))
