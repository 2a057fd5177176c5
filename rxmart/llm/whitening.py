"""Vectors rotated to their principal components and scaled to unit variance.

The covariance is summed on the executors, each task adding up its own vectors after the mean is taken off. Only the
matrix, whose size depends on the vectors' length alone, comes to the driver; its leading components go back in a
broadcast that projects every vector.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm import eigen

PARTIAL = "size int, line int, total array<double>"


@dataclass(frozen=True)
class Moments:
    """Number, sums and covariance (divisor: the number) of all vectors of one length."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length: moments of the fitted vectors, unit components as rows, their variances."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Share of each component in the total variance."""
        return self.variances / np.trace(self.moments.covariance)


def by_length(vectors: pa.Array):
    """(length, positions, matrix) for each length of vector in an Arrow list column. Null and empty vectors are passed over."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    flat, starts = vectors.flatten().to_numpy(), np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == size)
        yield size, at, flat[starts[at][:, None] + np.arange(size)]


def partial_rows(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    rows = [(size, i, row) for size, total in totals.items() for i, row in enumerate(total)]
    sizes, lines, values = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(sizes, pa.int32()), pa.array(lines, pa.int32()), pa.array(values, pa.list_(pa.float64()))], names=["size", "line", "total"])


def summed(vectors: DataFrame, each: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per length of vector, the sum of the matrices that ``each`` makes of that length and a block of vectors.

    Every task adds up its own blocks. What tasks found is added up line by line on the executors.
    """
    def within_task(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, block in by_length(batch.column(0)):
                totals[size] = totals.get(size, 0) + each(size, block)
        yield partial_rows(totals)

    def over_tasks(batches):
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for size, line, total in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2)):
                totals[size, line] = totals.get((size, line), 0) + total.values.to_numpy()
        keys = list(totals)
        yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in keys], pa.int32()) for i in (0, 1)] + [pa.array(list(totals.values()), pa.list_(pa.float64()))],
                                         names=["size", "line", "total"])

    lines = vectors.mapInArrow(within_task, PARTIAL).repartition("size", "line").mapInArrow(over_tasks, PARTIAL).toArrow().sort_by([("size", "ascending"), ("line", "ascending")])
    sizes, totals = lines["size"].to_numpy(), lines["total"].combine_chunks()
    return {size: np.stack([totals[i].values.to_numpy() for i in np.flatnonzero(sizes == size).tolist()]) for size in np.unique(sizes).tolist()}


def moments(vectors: DataFrame) -> dict[int, Moments]:
    """Moments per length of the vectors in a one-column table of finite numbers without nulls."""
    spark = vectors.sparkSession
    totals = summed(vectors, lambda size, block: np.stack([np.full(size, float(len(block))), block.sum(axis=0)]))
    means = spark.sparkContext.broadcast({size: total / count for size, (count, total) in totals.items()})

    def products(size, block):
        centred = block - means.value[size]
        return centred.T @ centred

    squares = summed(vectors, products)
    return {size: Moments(int(count[0]), total, squares[size] / count[0]) for size, (count, total) in totals.items()}


def fit(vectors: DataFrame, components: int = 8) -> dict[int, Whitening]:
    """The whitening for each length of the vectors in a one-column table of finite numbers without nulls.

    Components are numbered by falling variance. There are fewer than ``components`` if the vectors are
    shorter or vary in fewer directions: a direction without variance cannot be scaled. Equal vectors
    all count. An empty table gives no whitening.
    """
    found = {}
    for size, own in moments(vectors).items():
        variances, directions = eigen.leading(own.covariance, components)
        real = variances > size * np.finfo(float).eps * np.abs(variances).max()
        found[size] = Whitening(own, directions[real], variances[real])
    return found


def whiten(rows: DataFrame, column: str, fitted: dict[int, Whitening], into: str = "white") -> DataFrame:
    """``rows`` with the whitened ``column`` added as an array of doubles; null where that is null or of an unknown length."""
    known = rows.sparkSession.sparkContext.broadcast({
        size: (w.moments.sums / w.moments.n, w.components / np.sqrt(w.variances)[:, None]) for size, w in fitted.items()})

    def project(vectors: pa.Array) -> pa.Array:
        out: list = [None] * len(vectors)
        for size, at, block in by_length(vectors):
            if size in known.value:
                mean, scaled = known.value[size]
                for i, row in zip(at.tolist(), (block - mean) @ scaled.T):
                    out[i] = row
        return pa.array(out, pa.list_(pa.float64()))

    return rows.withColumn(into, F.arrow_udf(project, "array<double>")(F.col(column).cast("array<double>")))


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of the whitened vectors in a one-column table is from the identity: the largest difference of an entry."""
    return max((float(np.abs(own.covariance - np.eye(size)).max()) for size, own in moments(whitened).items()), default=0.0)
