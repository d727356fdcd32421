"""Keyed upsert of a batch into a stored table, as row-at-a-time upserts leave it.

Rows of the batch apply in order.  For a key the batch repeats, the last
row sets the updatable columns and the first row (or the stored row) sets
the rest; a new NULL overwrites.  Nothing is deleted.  Parquet has no
in-place update, so callers write the result to a fresh folder: a whole
snapshot, or the touched parts of a keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_batch(batch: DataFrame, key_cols: list[str], update_cols: list[str],
                   order_cols: list[str]) -> DataFrame:
    """One row per key: frozen columns from the first row, updatable ones from the last.

    min_by / max_by over the order struct combine on the map side, so a
    heavily repeated key never gathers in one task.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    frozen = [c for c in batch.columns if c not in key_cols and c not in update_cols]
    first = F.min_by(F.struct(*[F.col(c) for c in frozen]), order).alias("_first") if frozen else None
    last = F.max_by(F.struct(*[F.col(c) for c in update_cols]), order).alias("_last")
    aggs = [a for a in (first, last) if a is not None]
    out = batch.groupBy(*key_cols).agg(*aggs)
    cols = [F.col(c) for c in key_cols]
    cols += [F.col(f"_first.{c}").alias(c) for c in frozen]
    cols += [F.col(f"_last.{c}").alias(c) for c in update_cols]
    return out.select(*cols).select(*batch.columns)


def keyed_upsert(stored: DataFrame, batch: DataFrame, key_cols: list[str], update_cols: list[str],
                 order_cols: list[str], id_col: str, all_ids: DataFrame | None = None) -> DataFrame:
    """The stored table after the batch's upserts, one row per key.

    ``batch`` carries the stored table's columns (minus ``id_col``) plus the
    order columns.  Matched keys keep their stored frozen columns and take
    the batch's updatable ones; new keys take the collapsed batch row and a
    new unique id above the largest of ``all_ids`` (by default ``stored``).
    """
    collapsed = collapse_batch(batch, key_cols, update_cols, order_cols)
    s, b = stored.alias("s"), collapsed.withColumn("_matched", F.lit(True)).alias("b")
    same_key = [F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key_cols]
    # Both sides may be large, so neither is gathered in the driver to be broadcast.
    kept = s.join(b.hint("merge"), same_key, "left").select(*[
        F.when(F.col("b._matched"), F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c) if c in update_cols else F.col(f"s.{c}")
        for c in stored.columns])
    new = b.join(s.select(*key_cols).alias("s").hint("merge"), same_key, "left_anti").select("b.*")
    start = (stored if all_ids is None else all_ids).agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_start"))
    return kept.unionByName(assign_ids(new, start, order_cols + key_cols, id_col).select(*stored.columns))


def assign_ids(df: DataFrame, start: DataFrame, order_cols: list[str], id_col: str = "id") -> DataFrame:
    """Give each row a new unique id greater than the one-row ``start`` value.

    Rows are range-partitioned and sorted on ``order_cols`` (a unique order),
    so ``monotonically_increasing_id`` gives the same ids if a task is re-run.
    Ids are unique, not dense.  ``start`` is a one-row aggregate, broadcast.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    with_start = ordered.crossJoin(F.broadcast(start))
    return with_start.withColumn(id_col, F.col("_start") + 1 + F.monotonically_increasing_id()).drop("_start")
