"""Near-duplicate vectors by an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells. A vector lies in the cell of
its nearest centroids and visits the cells nearest to it in the order of the multi-sequence
algorithm. How many it visits is set on a sample, so that a partner at the threshold is met with the
wanted probability. What it meets is verified by exact cosines. The codebooks grow with the table: a finer
grid takes more visits, but each meets fewer vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.columns import stored
from rxmart.llm.graph import components

COSINE = 0.93
CENTROIDS = 16  # per half, at least
MOST_CENTROIDS = 1024
VISIT = 200  # comparisons that cost as much as carrying a vector to one more cell
SAMPLE = 20_000
TRIALS = 4_000
RECALL = 0.999
CELL_ROWS = 4096


def codebook(half: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the rows by k-means."""
    rng = np.random.default_rng(3)
    centres = half[rng.permutation(len(half))[:size]].copy()
    for _ in range(rounds):
        near = distances(half, centres).argmin(1)
        for k in range(len(centres)):
            if (own := near == k).any():
                centres[k] = half[own].mean(0)
    return centres


def distances(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, but for a term that is the same for all centroids of a row, made 0 at the nearest."""
    far = (centres ** 2).sum(1) - 2 * half @ centres.T
    return far - far.min(1, keepdims=True) if len(far) else far


def nearest_cells(first: np.ndarray, second: np.ndarray, count: int) -> list[int]:
    """The ``count`` cells with the least sum of distances, nearest first (multi-sequence algorithm)."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, out = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, []
    while heap and len(out) < count:
        _, i, j = heapq.heappop(heap)
        out.append(int(a[i]) * len(second) + int(b[j]))
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return out


def visits_needed(own: np.ndarray, partner: np.ndarray, books: list[np.ndarray], recall: float) -> int:
    """Cells that vectors visit until the share ``recall`` of them has met the cell of its partner."""
    cut = books[0].shape[1]
    halves = [(own[:, :cut], partner[:, :cut]), (own[:, cut:], partner[:, cut:])]
    (first, a), (second, b) = [(distances(x, book), distances(y, book).argmin(1)) for (x, y), book in zip(halves, books)]
    each = np.arange(len(own))
    total = first[each, a] + second[each, b]
    rank = [np.searchsorted(np.sort(near), far - others).sum() for near, others, far in zip(second, first, total)]
    return min(int(np.quantile(rank, recall, method="higher")) + 1, len(books[0]) * len(books[1]))


def fit(sample: np.ndarray, cosine: float, recall: float = RECALL, peers: float = 0) -> tuple[np.ndarray, np.ndarray, int]:
    """Both codebooks, and how many cells a vector visits.

    Partners at exactly the threshold are made from sampled vectors in random directions; the number
    of cells is the one within which the share ``recall`` of them lies. The codebooks double while that
    makes the search cheaper for vectors that have ``peers`` others to be told from.
    """
    cut = sample.shape[1] // 2
    rng = np.random.default_rng(4)
    own = sample[rng.integers(len(sample), size=TRIALS)]
    side = rng.normal(size=own.shape)
    side -= (side * own).sum(1, keepdims=True) * own
    norm = np.linalg.norm(side, axis=1, keepdims=True)
    partner = cosine * own + np.sqrt(1 - cosine ** 2) * side / np.where(norm > 0, norm, 1)
    best, least, size = None, np.inf, min(CENTROIDS, len(sample))
    while best is None or size <= min(MOST_CENTROIDS, len(sample) // 16):
        books = [codebook(half, size) for half in (sample[:, :cut], sample[:, cut:])]
        count = visits_needed(own, partner, books, recall)
        cost = count * (VISIT + peers / size ** 2)
        if cost >= least:
            break
        best, least, size = (*books, count), cost, 2 * size
    return best


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row with ``vec_id``, ``embedding`` and ``label``.

    Vectors with equal labels, and equally many components, are linked if their cosine in double
    precision is ``cosine`` or more. ``component_id`` is the smallest vec_id that links reach. Rows without
    a label, and vectors that are null, empty, zero or hold null or non-finite components, link with
    nothing. Equal vectors of a label are searched for once, whatever their number.
    """
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x * x))
    sound = F.col("label").isNotNull() & F.coalesce(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)), F.lit(False)) & (norm > 0) & (norm < float("inf"))
    rows = vectors.select("vec_id", "label", F.when(sound, numbers).alias("vector"))
    kinds = rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    kinds = stored(kinds.withColumns({"id": F.monotonically_increasing_id(), "size": F.size("vector")}), "distinct-vectors")

    books = {}
    labels = kinds.groupBy("size", "label").agg(F.count(F.lit(1)).alias("n"))
    peers = F.sum(F.col("n").cast("double") ** 2) / F.sum("n")
    for size, n, others in labels.groupBy("size").agg(F.sum("n"), peers).collect():  # a few lengths
        some = kinds.where((F.col("size") == size) & (F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < SAMPLE / n * 1_000_003)).select("vector").limit(2 * SAMPLE).toArrow()
        flat = some["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        if len(flat):
            books[size] = fit(unit(flat), cosine, recall, others)
    known = spark.sparkContext.broadcast(books)

    def visit(batches):
        for batch in batches:
            cells: list = [None] * batch.num_rows
            sizes = batch.column(4).to_numpy()
            flat, ends = batch.column(3).flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                first, second, count = known.value.get(size, (np.zeros((1, size // 2)), np.zeros((1, size - size // 2)), 1))
                own = unit(flat[(ends[at][:, None] + np.arange(size))])
                for low in range(0, len(at), 1024):
                    some = own[low:low + 1024]
                    near = zip(distances(some[:, :size // 2], first), distances(some[:, size // 2:], second))
                    for i, (a, b) in zip(at[low:low + 1024].tolist(), near):
                        cells[i] = nearest_cells(a, b, count)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], names=["id", "label", "copies", "vector", "size", "cells"])

    label = next(f.dataType.simpleString() for f in vectors.schema if f.name == "label")
    visits = stored(kinds.select("id", "label", "copies", "vector", "size")
                    .mapInArrow(visit, f"id long, label {label}, copies long, vector array<double>, size int, cells array<int>"), "visits")
    # A cell with many vectors is dealt out in parts; who visits the cell visits each part.
    cell = ["label", "size", "cell"]
    homes = visits.withColumn("cell", F.element_at("cells", 1))
    parts = homes.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("parts"))
    stay = homes.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    come = visits.withColumn("cell", F.explode("cells")).join(parts, cell).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    shape = lambda df, guest: df.select(F.xxhash64(*cell, "part").alias("node"), F.lit(guest).alias("guest"), "id", "copies", "vector")
    met = shape(stay, False).unionByName(shape(come, True)).repartition("node").sortWithinPartitions("node", "guest")
    found = stored(met.mapInArrow(lambda batches: compare(batches, cosine), "id long, links long, other long"), "vector-links")

    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = kinds.join(counts, "id", "left").join(groups, kinds["id"] == groups["node"], "left").withColumn("group", F.coalesce("component", "id"))
    least = named.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    named = named.join(least, "group").select("label", "vector", F.coalesce("links", F.lit(0)).alias("n_links"), "component_id")
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare(batches, cosine: float):
    """Links of the guests of each cell part with those who live there, who come first in the rows.

    Per guest: (id, links, other), ``links`` counting all copies but the guest itself, ``other`` a vector of
    its group. A few more rows with no links tie groups that a guest has joined.
    """
    node, homes, ids, copies, group = None, [], None, None, None
    for batch in batches:
        nodes, guest = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((nodes[1:] != nodes[:-1]) | (guest[1:] != guest[:-1])) + 1
        out = ([], [], [])
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start == stop:
                continue
            own = batch.slice(start, stop - start)
            names, n = own.column(2).to_numpy(), own.column(3).to_numpy()
            rows = unit(own.column(4).flatten().to_numpy().reshape(len(names), -1))
            if not guest[start]:
                if nodes[start] != node:
                    node, homes = nodes[start], []
                homes.append((rows, names, n))
                group = None
                continue
            if group is None:
                here, ids, copies = (np.concatenate(x) for x in zip(*homes))
                group = np.arange(len(ids))
            for low in range(0, len(names), 512):
                near = rows[low:low + 512] @ here.T >= cosine
                near |= names[low:low + 512, None] == ids
                links = near @ copies - (near & (names[low:low + 512, None] == ids)).any(1)
                for i in np.flatnonzero(links > 0).tolist():
                    met = np.unique(group[near[i]])
                    for other in met[1:].tolist():  # the guest joins groups that were apart
                        group[group == other] = met[0]
                        for column, value in zip(out, (ids[other], 0, ids[met[0]])):
                            column.append(value)
                    for column, value in zip(out, (names[low + i], links[i], ids[met[0]])):
                        column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["id", "links", "other"])
