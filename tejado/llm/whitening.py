"""Whiten vectors along their main directions, found by Chebyshev-filtered subspace iteration.

The covariance matrix is never built.  Every step multiplies it with a narrow
block of directions in one pass over the stored vectors: each task centres
its vectors, multiplies twice and hands on a sum as small as the block.  A
polynomial of the covariance, made of such passes by the Chebyshev
recurrence, damps the part of the spectrum below the wanted one.  QR keeps
the block's directions apart, and Rayleigh-Ritz reads the components from
it, until the residual of every wanted component is small enough.

Entries are whole numbers, so that sums over any number of vectors are exact
and centring loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejado.llm.common import stored, with_library

COMPONENTS = 32
# Directions carried along besides the wanted ones; the more, the faster the damping.
GUARDS = 16
DEGREE = 8
MAX_ROUNDS = 60
# Largest residual of a component, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
# Smallest eigenvalue, as a share of the largest, that counts as spread and not as rounding.
NO_SPREAD = 1e-12
LOWEST_STEPS = 10
SCALE, OFFSET = 64, 1_000_000
# Vectors with entries from here on are left out, so that sums over 2^26 such entries still fit 64 bits.
LARGEST = 2.0 ** 30


def whole_vectors(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id, x`` of every usable vector, each entry ``c`` as ``floor(64 * c) + 1000000``; stored."""
    usable = table.select(table[id_column].alias("id"), table[vector].cast("array<double>").alias("v")).filter(
        F.forall("v", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))) & (F.size("v") > 0))
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is not None:
        usable = usable.filter(F.size("v") == sizes["size"])
    return stored(usable.select("id", F.transform("v", lambda c: F.floor(c * SCALE).cast("long") + OFFSET).alias("x")),
                  "whitening")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one a row."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


class CentredVectors:
    """Stored whole-number vectors with their number and sums, and passes over them."""

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors
        self.n = vectors.count()
        self.sums = self._total(lambda x: x.sum(axis=0)[None, :], "long")[0] if self.n else np.zeros(0, np.int64)

    def _total(self, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        """Sum over all vectors of what ``part`` makes of a batch's; each task adds up its own before the shuffle."""
        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    new = part(_matrix(batch))
                    total = new if total is None else total + new
            if total is not None:
                yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "entries": list(total)})

        found = (self.vectors.select("x").mapInArrow(parts, f"row long, entries array<{kind}>")
                 .select("row", F.posexplode("entries").alias("column", "entry"))
                 .groupBy("row", "column").agg(F.sum("entry").alias("entry")).toPandas())
        total = np.zeros((found["row"].max() + 1, found["column"].max() + 1), np.int64 if kind == "long" else np.float64)
        total[found["row"], found["column"]] = found["entry"]
        return total

    def centre(self) -> Callable[[np.ndarray], np.ndarray]:
        """Function that takes the mean from whole-number vectors, its whole part first, so that nothing is lost."""
        whole = self.sums // max(self.n, 1)
        rest = (self.sums - self.n * whole) / max(self.n, 1)
        return lambda x: (x - whole) - rest

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """Covariance matrix times ``block``."""
        centre = self.centre()

        def part(x: np.ndarray) -> np.ndarray:
            centred = centre(x)
            return centred.T @ (centred @ block)

        return self._total(part, "double") / self.n

    def covariance_along(self, directions: np.ndarray) -> np.ndarray:
        """Covariance matrix of the vectors' places along ``directions``."""
        centre = self.centre()

        def part(x: np.ndarray) -> np.ndarray:
            places = centre(x) @ directions
            return places.T @ places

        return self._total(part, "double") / self.n

    def total_variance(self) -> float:
        """Trace of the covariance matrix."""
        centre = self.centre()
        return float(self._total(lambda x: np.square(centre(x)).sum(keepdims=True), "double")[0, 0]) / self.n


def _lower_edge(data: CentredVectors, rng: np.random.Generator) -> float:
    """About the smallest eigenvalue, from a few Lanczos steps; it only steers how fast the filter damps."""
    basis = [rng.standard_normal(len(data.sums))]
    basis[0] /= np.linalg.norm(basis[0])
    images = []
    for _ in range(min(LOWEST_STEPS, len(data.sums))):
        images.append(data.covariance_times(basis[-1][:, None])[:, 0])
        known = np.array(basis)
        rest = images[-1] - known.T @ (known @ images[-1])
        rest -= known.T @ (known @ rest)
        length = np.linalg.norm(rest)
        if length <= NO_SPREAD * np.linalg.norm(images[-1]):
            break
        basis.append(rest / length)
    projected = np.array(basis[:len(images)]) @ np.array(images).T
    return max(0.0, float(np.linalg.eigvalsh((projected + projected.T) / 2)[0]))


def _filtered(data: CentredVectors, block: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """Chebyshev polynomial of the covariance times ``block``: small between ``low`` and ``high``, one near ``top``."""
    middle, half = (high + low) / 2, (high - low) / 2
    first = scale = half / (top - middle)
    older, newer = block, (data.covariance_times(block) - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        older, newer = newer, (2 * following / half * (data.covariance_times(newer) - middle * newer)
                               - scale * following * older)
        scale = following
    return newer


def main_components(data: CentredVectors, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of the covariance matrix, falling, and their unit eigenvectors as columns.

    Directions without spread are left out.
    """
    dimensions = len(data.sums)
    rng = np.random.default_rng(20_260)
    width = min(dimensions, components + GUARDS)
    wanted = min(dimensions, components)
    block = np.linalg.qr(rng.standard_normal((dimensions, width)))[0]
    low = _lower_edge(data, rng) if width < dimensions else 0.0
    for _ in range(MAX_ROUNDS):
        image = data.covariance_times(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if residual <= TOLERANCE * max(values[0], 0) or values[0] <= 0:
            spread = values[:wanted] > NO_SPREAD * max(values[0], 0)
            return values[:wanted][spread], block[:, :wanted][:, spread]
        high = values[-1]
        block = np.linalg.qr(_filtered(data, block, min(low, 0.9 * high), high, values[0]))[0]
    raise ArithmeticError(f"components not certain after {MAX_ROUNDS} rounds: residual {residual}")


def whiten(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Places of all vectors along their main components, scaled to unit variance.

    Entries become whole numbers first (64 steps to one).  Returns, for each
    vector, ``id``, ``n`` (vectors the fit rests on), ``deviation`` (exact
    sum over all dimensions of ``(n * x - sum)^2``; null if it is beyond 64
    bits), ``whitened`` (one place for each component, largest variance first),
    ``explained`` (each component's share of all variance) and
    ``identity_error`` (largest departure of the places' covariance from the
    identity matrix).

    Left out: vectors that are null or empty, that hold null, non-finite or
    enormous entries (2^30 and up), or have another length than most.
    Repeated rows count and are returned each time.  Directions without any spread give no component, so
    equal vectors, or a single one, have empty lists.  An empty table gives
    an empty one.
    """
    with_library(table.sparkSession)
    key = table.schema[id_column].dataType.simpleString()
    data = CentredVectors(whole_vectors(table, id_column, vector))
    n, sums, centre = data.n, data.sums, data.centre()
    values, scaled, explained, error = np.zeros(0), np.zeros((len(sums), 0)), np.zeros(0), 0.0
    if n and (total := data.total_variance()) > 0:
        values, directions = main_components(data, components)
        scaled, explained = directions / np.sqrt(values), values / total
        error = float(np.abs(data.covariance_along(scaled) - np.eye(len(values))).max())

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            centred = centre(x)
            too_large = np.square(n * centred).sum(axis=1) > 2.0 ** 63 * 0.999
            deviation = pa.array(np.square(n * x - sums).sum(axis=1), mask=too_large)
            whitened = pa.array(list(centred @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), deviation, whitened], ["id", "deviation", "whitened"])

    return data.vectors.mapInArrow(places, f"id {key}, deviation long, whitened array<double>").select(
        "id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
