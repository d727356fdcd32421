"""Positions in a global order without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejado.session import run_folder
from tejado.sources.tables import write_table


def _placed(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows dealt by ranges of ``order`` and sorted, each with its slice (``_pid``) and its place there (``_mid``).

    They are written once to the shared work folder.  Computing the shuffle
    again could draw other boundaries, and offsets counted in one run would
    then not fit the rows of another.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_mid"))
    path = run_folder(df.sparkSession, "ordering")
    write_table(placed, path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based BIGINT position in ``order`` (which must be a total order).

    Each slice of the order numbers its own rows; a table of one row per
    slice (broadcast) adds the number of rows in the slices before it.
    """
    placed = _placed(df, order)
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (placed.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_mid") + 1)
            .drop("_pid", "_mid", "_off"))


def rank_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """1-based rank of each row within its group, in ``order`` (a total order within the group).

    The global position over (group, order) minus the group's first position:
    a hot group is spread over several range partitions instead of one task.
    """
    full = [F.col(c) for c in group_cols] + order
    positioned = global_position(df, full, "_gpos")
    starts = positioned.groupBy(*[F.col(c).alias(f"_g_{c}") for c in group_cols]).agg(
        F.min("_gpos").alias("_start"))
    joined = positioned.join(starts, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols])
    return (joined.withColumn(name, F.col("_gpos") - F.col("_start") + 1)
            .drop("_gpos", "_start", *[f"_g_{c}" for c in group_cols]))


def rank_small(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Row number over a small, bounded result (a top-k or an aggregate of a bounded key)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def exact_median(df: DataFrame, group_cols: list[str], value: str, tie: str) -> DataFrame:
    """Exact interpolated median of ``value`` per group (mean of the two middle values for an even count).

    Ranks come from :func:`rank_within`, so a group holding a large share of
    the rows is spread over several tasks; only the one or two middle rows of
    each group are aggregated.  ``tie`` is a unique column that makes the
    order total.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*group_cols, value, tie)
    counts = vals.groupBy(*[F.col(c).alias(f"_c_{c}") for c in group_cols]).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(vals, group_cols, [F.asc(value), F.asc(tie)], "_rk")
    j = ranked.join(counts, [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in group_cols])
    lo, hi = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)
    middle = j.filter((F.col("_rk") == lo) | (F.col("_rk") == hi))
    return middle.groupBy(*group_cols).agg(F.avg(F.col(value).cast("double")).alias("median"))


def exact_median_overall(df: DataFrame, value: str) -> DataFrame:
    """One row with the exact interpolated median of all of ``value``; NULL if there is none.

    Rows are counted for each distinct value first, so only those counts are
    put in order.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    upto = prefix_sum(counted, value, "_n", "_upto").select(value, "_upto")
    total = upto.agg(F.max("_upto").alias("_total"))
    middle = [F.min(F.when(F.col("_upto") >= place, F.col(value).cast("double")))
              for place in (F.floor((F.col("_total") + 1) / 2), F.ceil((F.col("_total") + 1) / 2))]
    return upto.join(F.broadcast(total)).agg(((middle[0] + middle[1]) / 2).alias("median"))


def prefix_sum(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` in the total order of the unique column ``order``, across the whole table.

    Range partitions each hold one slice of the order; each partition's sum
    (one row per partition, broadcast) gives its offset, and a window per
    partition adds the running sum inside it.  No task sees more than one
    range partition.
    """
    parts = _placed(df, [F.col(order)]).drop("_mid")
    sums = parts.groupBy("_pid").agg(F.sum(value).alias("_s"))
    offsets = sums.select("_pid", (F.sum("_s").over(Window.orderBy("_pid")) - F.col("_s")).alias("_off"))
    inner = F.sum(value).over(Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return (parts.withColumn("_in", inner).join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_in")).drop("_pid", "_in", "_off"))
