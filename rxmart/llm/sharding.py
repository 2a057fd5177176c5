"""Resharding with the fewest moved bytes.

The rows of every old shard fall into blocks by a hash. A minimum-cost flow from the old shards'
sizes to the new shards' capacities says how many bytes go where; staying costs nothing, moving a
byte costs one. Whole blocks are then dealt out to fill these flows, and only files of shards that
gain or lose blocks are written anew.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmart.llm.columns import few_rows
from rxmart.session import scratch_path

BLOCKS = 256  # per old shard at least
BLOCK_BYTES = 1 << 26  # of a block, about: one task orders it


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Bytes from each old shard to each new one, at the least total cost. Capacities must hold all supplies.

    Augments along cheapest paths in the residual network until every supply is placed.
    """
    olds, news = len(supply), len(capacity)
    flow = [[0] * news for _ in range(olds)]
    left, room = list(supply), list(capacity)
    while any(left):
        best = [0 if left[i] else None for i in range(olds)] + [None] * news
        parent, queue = {}, deque(i for i in range(olds) if left[i])
        while queue:
            at = queue.popleft()
            steps = ([(olds + j, cost[at][j]) for j in range(news)] if at < olds else
                     [(i, -cost[i][at - olds]) for i in range(olds) if flow[i][at - olds]])
            for to, price in steps:
                if best[to] is None or best[at] + price < best[to]:
                    best[to], parent[to] = best[at] + price, at
                    queue.append(to)
        ends = [olds + j for j in range(news) if room[j] and best[olds + j] is not None]
        if not ends:
            raise ValueError("the new shards can't hold all rows")
        path = [min(ends, key=lambda e: best[e])]
        while path[-1] in parent and not (path[-1] < olds and left[path[-1]] and best[path[-1]] == 0):
            path.append(parent[path[-1]])
        path.reverse()
        back = [flow[path[k + 1]][path[k] - olds] for k in range(len(path) - 1) if path[k] >= olds]
        amount = min([left[path[0]], room[path[-1] - olds], *back])
        for a, b in zip(path, path[1:]):
            if a < olds:
                flow[a][b - olds] += amount
            else:
                flow[b][a - olds] -= amount
        left[path[0]] -= amount
        room[path[-1] - olds] -= amount
    return flow


def plan_blocks(blocks: list[tuple[int, int, int]], shards: int) -> tuple[list[int], list[int]]:
    """The new shard of every (old shard, block, bytes), and the new shards' old ones (-1: a new place).

    New shards have equal capacities. The largest old shards keep their places. Blocks go out by
    falling size, each to where the flow from its shard has most left; the small ones fill the gaps.
    """
    sizes: dict[int, int] = {}
    for old, _, size in blocks:
        sizes[old] = sizes.get(old, 0) + size
    olds = sorted(sizes)
    homes = sorted(sorted(olds, key=lambda o: (-sizes[o], o))[:shards])
    homes += [-1] * (shards - len(homes))
    total = sum(sizes.values())
    capacity = [total // shards + (j < total % shards) for j in range(shards)]
    flow = cheapest_flow([sizes[o] for o in olds], capacity, [[int(home != o) for home in homes] for o in olds])
    due = {o: flow[i] for i, o in enumerate(olds)}
    room, to = capacity[:], [0] * len(blocks)
    for k in sorted(range(len(blocks)), key=lambda k: (-blocks[k][2], blocks[k])):
        old, _, size = blocks[k]
        fits = [j for j in range(shards) if min(due[old][j], room[j]) >= size]
        to[k] = max(fits, key=lambda j: (due[old][j], -j)) if fits else max(range(shards), key=lambda j: (room[j], -j))
        due[old][to[k]] -= size
        room[to[k]] -= size
    return to, homes


def reshard(docs: DataFrame, old_shard: str | Column, shards: int, size: Column, order: list[str], blocks: int | None = None) -> DataFrame:
    """Move rows from their old shards to ``shards`` new ones of nearly equal bytes and write the affected files.

    Returns the rows as read from their new places, with ``shard`` and ``slot`` (gapless from 0). Null
    counts as an old shard of its own. ``order`` names the columns that order the rows of a block;
    equal rows are interchangeable. ``blocks`` per old shard grow with the table unless given. Columns named ``shard`` and ``slot`` are replaced,
    others stay as they are. An empty table gives no rows.
    """
    spark, docs = docs.sparkSession, docs.drop("shard", "slot")
    old = old_shard if isinstance(old_shard, Column) else F.col(old_shard)
    if blocks is None:
        largest = docs.groupBy(old.cast("string")).agg(F.sum(size).alias("bytes")).agg(F.max("bytes")).first()[0] or 0
        blocks = max(BLOCKS, int(largest) // BLOCK_BYTES)
    rows = docs.withColumns({"_old": old.cast("string"), "_block": F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int")})
    found = rows.groupBy("_old", "_block").agg(F.sum(size).cast("long").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()  # old shards x blocks at most
    found.sort(key=lambda r: (r["_old"] is None, r["_old"] or "", r["_block"]))
    names = {name: i for i, name in enumerate(dict.fromkeys(r["_old"] for r in found))}
    to, homes = plan_blocks([(names[r["_old"]], r["_block"], r["bytes"]) for r in found], shards)
    slots, placed, content = [0] * shards, [], [set() for _ in range(shards)]
    for r, shard in zip(found, to):
        placed.append((r["_old"], r["_block"], shard, slots[shard]))
        slots[shard] += r["n"]
        content[shard].add((names[r["_old"]], r["_block"]))
    before: dict[int, set] = {}
    for r in found:
        before.setdefault(names[r["_old"]], set()).add((names[r["_old"]], r["_block"]))
    affected = [j for j in range(shards) if content[j] != before.get(homes[j], set())]
    places = few_rows(spark, placed, "_from string, _part int, shard int, _first long")
    moved = rows.join(F.broadcast(places), F.col("_old").eqNullSafe(F.col("_from")) & (F.col("_block") == F.col("_part"))).drop("_from", "_part")
    out = moved.where(~F.col("shard").isin(affected))
    if affected:
        folder = scratch_path(spark, "shards")
        moved.where(F.col("shard").isin(affected)).write.partitionBy("shard").parquet(folder)
        new = spark.read.schema(moved.schema).parquet(folder).select(*moved.columns)
        out = new if len(affected) == shards else out.unionByName(new)
    number = F.row_number().over(Window.partitionBy("_old", "_block").orderBy(*order))
    return out.withColumn("slot", F.col("_first") + number - 1).drop("_old", "_block", "_first")
