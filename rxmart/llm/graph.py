"""Connected components of a link table, and groups of rows inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.columns import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); a component is named by its smallest node.

    Alternates two steps until nothing changes. Each ties the neighbours of a node to the smallest
    of them: first those larger than the node, then the others. The links end as stars around the
    smallest nodes. The number of rounds grows with the logarithm of the graph's size, and no task
    ever holds a node's neighbours.
    """
    pair = lambda a, b: [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]
    now = stored(links.where("a <> b").select(*pair("a", "b")).distinct(), "links")
    seen = None
    while (mark := tuple(now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())) != seen and mark[0]:
        seen = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(*pair("b", "m")))).alias("e")).select("e.a", "e.b")
        now = stored(small.where("a <> b").distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def whole_groups(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by an integer column, re-cut so that no group is divided, with the groups' first rows and the end."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = len(keys) - int(np.argmin((keys == keys[-1])[::-1])) if keys[0] != keys[-1] else 0
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield _cut(held, key)
            held = []
        if cut:
            yield _cut([*held, batch.slice(0, cut)], key)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _cut(held, key)


def _cut(parts: list[pa.RecordBatch], key: int) -> tuple[pa.RecordBatch, np.ndarray]:
    rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    keys = rows.column(key).to_numpy()
    return rows, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def search_groups(n: int, similar) -> np.ndarray:
    """The first member of each item's group, where ``similar(item, others)`` tells which of the others link to an item.

    Every item is compared with those not yet in a group, so no link between groups is missed and
    dense groups cost little.
    """
    root, free = np.arange(n), np.arange(n)
    while len(free):
        first, free, queue = free[0], free[1:], [free[0]]
        while queue and len(free):
            near = similar(queue.pop(), free)
            found = free[near]
            root[found] = first
            free = free[~near]
            queue.extend(found.tolist())
    return root
