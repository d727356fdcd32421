"""Mix sources to target weights with hash thresholds.

Every document gets a fixed 60-bit hash.  Words are summed by source and by
the leading bits of the hash; the running sums show in which hash bucket a
source reaches its budget, and only that bucket is split by the next bits.
After five rounds the threshold separates single hashes.  Documents are then
taken by comparing their hash with their source's threshold: nothing is
sorted, the choice is the same in every run, and a larger budget takes a
superset of what a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejado.llm.common import WORD, join_side, stored

HASH_BITS = 60
LEVEL_BITS = 12
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source: ``source, source_size, target``.

    Sources in code point order (null last) take ``weights`` in turn and
    share ``share`` of all words by weight.  A target stops at
    ``max_repeats`` times its source's size; the excess is shared again by
    weight among the others until none is above.  If all stop, the mix is
    smaller than asked.

    With sources ordered by size over weight, the stopped ones are the first
    of that order, so running sums find them at once.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing")
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source")))
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.withColumn("weight", F.get(table, ((place - 1) % len(weights)).cast("int")))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stopped = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - stopped) / open_weight
    # The first source that stays below its limit fixes the words per unit of weight for all after it.
    ranked = weighed.withColumn("level", level).withColumn(
        "level", F.when(F.col("level") * F.col("weight") <= limit, F.col("level")))
    common = F.first("level", ignorenulls=True).over(everything)
    return stored(ranked.select("source", "source_size",
                                F.least(limit, common * F.col("weight")).alias("target")), "mixing")


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, copies, threshold``: whole copies of all documents, and one more of those with a hash below."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    state = targets.select("source", copies.cast("int").alias("copies"),
                           (F.col("target") - copies * F.col("source_size")).alias("left"),
                           F.lit(0).cast("long").alias("prefix"))
    for done in range(0, HASH_BITS, LEVEL_BITS):
        rest = HASH_BITS - done - LEVEL_BITS
        # Only the bucket in which a source reaches its budget is split further.
        side = join_side(state.select(F.col("source").alias("_s"), F.col("prefix").alias("_p")), 64)
        inside = sizes.join(side, F.col("source").eqNullSafe(F.col("_s"))
                            & (F.shiftright("hash", rest + LEVEL_BITS) == F.col("_p")))
        bucket = F.shiftright("hash", rest).bitwiseAND((1 << LEVEL_BITS) - 1)
        histogram = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        fits = F.col("end") <= F.col("left")
        found = (histogram.withColumn("end", running).withColumnRenamed("source", "_s")
                 .join(state.select("source", "left"), F.col("source").eqNullSafe(F.col("_s")))
                 .groupBy("_s").agg(F.max(F.when(fits, F.col("end"))).alias("used"),
                                    F.min(F.when(~fits, F.struct("bucket", "words"))).alias("edge")))
        joined = state.join(found, F.col("source").eqNullSafe(F.col("_s")), "left")
        prefix = F.col("prefix") * (1 << LEVEL_BITS) + F.coalesce(F.col("edge.bucket"), F.lit(0))
        left = F.col("left") - F.coalesce("used", F.lit(0))
        if not rest:  # the edge is now a single hash: take it if that comes nearer to the target
            prefix = prefix + F.coalesce((left * 2 >= F.col("edge.words")).cast("long"), F.lit(0))
        state = stored(joined.select("source", "copies", left.alias("left"), prefix.alias("prefix")), "mixing")
    return state.select("source", "copies", F.col("prefix").alias("threshold"))


def _hash(docs: DataFrame, id_column: str, text: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(docs[id_column], docs[text]), 64 - HASH_BITS)


def plan_mix(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0,
             max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Size every document and find what each source gives to the mix.

    Returns two stored tables: ``id, source, size, hash`` per document and
    ``source, source_size, target, copies, threshold`` per source.  A
    document is taken ``copies`` times, and once more if its hash is below
    the threshold.

    Null or empty texts have size 0.  A null source is a source of its own.
    Rows that repeat id and text share one decision.  An empty table gives
    empty tables.
    """
    sizes = stored(docs.select(docs[id_column].alias("id"), docs[source].alias("source"),
                               word_count(docs[text]).alias("size"), _hash(docs, id_column, text).alias("hash")),
                   "mixing")
    targets = source_targets(sizes, weights, share, max_repeats)
    thresholds = _thresholds(sizes, targets).withColumnRenamed("source", "_s")
    # Whole copies that meet the target leave nothing for a further one, also of documents without words.
    more = F.when(F.col("target") > F.col("copies") * F.col("source_size"), F.col("threshold")).otherwise(F.lit(0))
    plan = targets.join(thresholds, F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumn("threshold", more)
    return sizes, stored(plan, "mixing")


def _times(hashed: Column) -> Column:
    return F.col("copies") + (hashed < F.col("threshold")).cast("int")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: ``id, size, source_size, target`` (of its source) and ``taken``, its words in the mix."""
    sizes, plan = plan_mix(docs, **options)
    side = join_side(plan.withColumnRenamed("source", "_s"), 96)
    return (sizes.join(side, F.col("source").eqNullSafe(F.col("_s")))
            .select("id", "size", "source_size", "target", (F.col("size") * _times(F.col("hash"))).alias("taken")))


def mix(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed rows, with the columns of ``docs``; a document taken n times is n rows."""
    _, plan = plan_mix(docs, id_column, text, source, **options)
    side = join_side(plan.select(F.col("source").alias("_s"), "copies", "threshold"), 96)
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[source].alias("source"),
                         _hash(docs, id_column, text).alias("hash"))
    return (packed.join(side, F.col("source").eqNullSafe(F.col("_s")))
            .select("row", F.explode(F.array_repeat(F.lit(1), _times(F.col("hash")))).alias("_n")).select("row.*"))
