"""Near-duplicate texts by a chosen-path set similarity join.

Documents are sets of five-word shingles. Each gets a row of minwise tokens. A tree starts by
branching documents on one token; nodes with too many documents branch again on a token or two that
the node itself selects, so similar documents stay together in some child while others part. Small
nodes are compared exhaustively, nodes that stay large in blocks. Independent trees are repeated until a pair at the threshold is
found with the wanted probability. What is found is then confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmart.llm.columns import stored, utf8
from rxmart.llm.graph import components, search_groups, whole_groups

WORDS = 5
PERCENT = 75  # similarity from which documents are linked
TOKENS = 96
TREES = 12  # a pair at the threshold misses all roots with probability 0.25 ** 12
LIKELY = 54  # equal tokens from which a pair is examined further; at the threshold 72 are expected
NODE_DOCS = 4096
NODE_SHINGLES = 2_000_000
DEPTH = 6
STEP = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z as a-z) and the rows' offsets among them. Every row must end with white space."""
    hashes, places, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    up, down = powers(BASE, STEP), powers(INVERSE, STEP)
    while start < len(data):
        stop = min(start + STEP, len(data))
        while not BLANK[data[stop - 1]]:  # a word reaches over the cut
            more = np.flatnonzero(BLANK[data[stop:stop + STEP]])
            stop = stop + int(more[0]) + 1 if len(more) else min(stop + STEP, len(data))
        part = data[start:stop]
        if len(part) > len(up):
            up, down = powers(BASE, len(part)), powers(INVERSE, len(part))
        inside = ~BLANK[part]
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edge[::2], edge[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((LOWER[part].astype(np.uint64) + np.uint64(1)) * up[:len(part)], dtype=np.uint64)])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        places.append(first + start)
        start = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), ends)


def shingle_hashes(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``WORDS`` words, and the rows' offsets. A shorter row is one run; an empty row has none."""
    count = np.diff(at)
    runs = np.where(count >= WORDS, count - WORDS + 1, np.minimum(count, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(at[:-1] - ends[:-1], runs) + np.arange(ends[-1])
    limit = np.repeat(at[1:], runs)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    for i in range(WORDS):
        factor = np.uint64(pow(BASE, i + 2, 1 << 64))
        total += np.where(first + i < limit, padded[first + i], np.uint64(i)) * factor
    return mix(total), ends


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, words, n_shingles, tokens, roots) per row.

    ``words`` identifies the sequence of words, ``tokens`` has a byte of each minwise token and ``roots``
    the full tokens that trees start from; these are null if a text has no words.
    """
    random = np.random.default_rng(5)
    factors = random.integers(1, 1 << 32, TOKENS + TREES, dtype=np.uint32) | np.uint32(1)
    shifts = random.integers(0, 1 << 32, TOKENS + TREES, dtype=np.uint32)

    def run(batches):
        for whole in batches:
            size = np.diff(utf8(whole.column(2))[1])
            cuts = np.flatnonzero(np.diff(np.cumsum(size) // (2 * STEP), prepend=0)) if len(size) else []
            for a, b in zip([0, *cuts], [*cuts, whole.num_rows]):
                if a < b:
                    yield sketch(whole.slice(a, b - a))

    def sketch(batch):
        words, at = word_hashes(*utf8(batch.column(2)))
        found, ends = shingle_hashes(words, at)
        full = np.flatnonzero(np.diff(ends))
        low = (found >> np.uint64(32)).astype(np.uint32)
        least = np.zeros((len(full), TOKENS + TREES), np.uint32)
        if len(full):
            for i, (factor, shift) in enumerate(zip(factors, shifts)):
                least[:, i] = np.minimum.reduceat((low ^ shift) * factor, ends[full])
        least = least * np.uint32(0x9E3779B1)  # a least value has few high bits: spread them
        distinct = np.zeros(batch.num_rows, np.int64)
        names: list = [None] * batch.num_rows
        tokens: list = [None] * batch.num_rows
        roots: list = [None] * batch.num_rows
        short = (least[:, :TOKENS] >> np.uint32(24)).astype(np.uint8)
        long = least[:, TOKENS:].astype(np.int64)
        for k, i in enumerate(full.tolist()):
            own = np.sort(found[ends[i]:ends[i + 1]])
            distinct[i] = 1 + np.count_nonzero(own[1:] != own[:-1])
            names[i] = hashlib.blake2b(words[at[i]:at[i + 1]].tobytes(), digest_size=16).digest()
            tokens[i], roots[i] = short[k].tobytes(), long[k]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(names, pa.binary()), pa.array(distinct), pa.array(tokens, pa.binary()), pa.array(roots, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "words", "n_shingles", "tokens", "roots"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.concat("text", F.lit(" ")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, words binary, n_shingles long, tokens binary, roots array<long>")


def branch(rows: DataFrame, weight: Column, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Nodes of the trees that start with ``rows`` (node, id, tokens, ...): the rows of small nodes, and those of nodes that stay large.

    A node heavier than ``limit`` selects one of the tokens, every third node two, and its documents
    branch on them, ``DEPTH`` times at most. Nodes of a single document are left out.
    """
    done, token = None, F.expr("substring(tokens, _at + 1, 1)")
    for depth in range(DEPTH + 1):
        sums = rows.groupBy("node").agg(F.sum(weight).alias("_weight"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        split = stored(rows.join(sums, "node"), "nodes")
        heavy = (F.col("_weight") > limit) & (F.col("_n") > 2)
        small = split.where(~heavy).drop("_weight", "_n")
        done = small if done is None else done.unionByName(small)
        large = split.where(heavy)
        if large.isEmpty():
            return done, None
        if depth < DEPTH:
            one = F.pmod(F.xxhash64("node"), F.lit(TOKENS)).cast("int")
            two = F.pmod(one + 1 + F.pmod(F.xxhash64("node", F.lit(1)), F.lit(TOKENS - 1)), F.lit(TOKENS)).cast("int")
            chosen = F.when(F.pmod(F.xxhash64("node", F.lit(2)), F.lit(3)) == 0, F.array(one, two)).otherwise(F.array(one))
            rows = large.withColumn("_at", F.explode(chosen)).withColumn("node", F.xxhash64("node", "_at", token)).drop("_at", "_weight", "_n")
    return done, large.drop("_weight", "_n")


def node_links(rows: DataFrame, weight: Column, limit: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``compare`` links (a, b) in the nodes of the trees that start with ``rows``.

    Most documents of a node that stays large are near copies of each other. The node is dealt out in
    parts, each with the node's first document. Documents linked to that one are in one group and
    needn't be compared with each other. All other pairs are: the documents are dealt over blocks,
    and every two blocks, but for two of linked documents, are a node of their own.
    """
    small, large = branch(rows, weight, limit)
    if large is None:
        return compare(small)
    blocks = lambda total: F.greatest(F.ceil(4 * F.col(total) / limit), F.lit(1)).cast("long")
    deal = lambda n: F.pmod(F.xxhash64("id"), n)
    # Several trees can leave the same documents together: one such node is enough.
    marks = large.groupBy("node").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("id")).alias("_mark"), F.sum(weight).alias("_weight"))
    once = marks.groupBy("_first", "_n", "_mark").agg(F.min("node").alias("node"), F.first("_weight").alias("_weight")).select("node", "_first", "_weight")
    large = stored(large.join(once, "node"), "large-nodes")
    first, parts = F.col("id") == F.col("_first"), blocks("_weight")
    dealt = large.withColumn("_part", F.explode(F.when(first, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(deal(parts)))))
    links = stored(compare(small.unionByName(dealt.withColumn("node", F.xxhash64("node", "_part")).select(small.columns))), "node-links")

    same = links.select(F.col("a").alias("_first"), F.col("b").alias("id"), F.lit(True).alias("_linked")).distinct()
    marked = stored(large.join(same, ["_first", "id"], "left").withColumn("_linked", F.col("_linked").isNotNull() | first), "marked-nodes")
    sums = marked.groupBy("node").agg(F.sum(F.when(~F.col("_linked"), weight)).alias("_others"), F.sum(F.when(F.col("_linked"), weight)).alias("_alike")).where("_others > 0")
    others, alike = blocks("_others"), blocks("_alike")
    own = F.when(F.col("_linked"), others + deal(alike)).otherwise(deal(others))
    against = F.sequence(F.lit(0).cast("long"), F.when(F.col("_linked"), others).otherwise(others + alike) - 1)
    pairs = marked.join(sums, "node").withColumn("_own", own).withColumn("_other", F.explode(against)).where("_own <> _other")
    node = F.xxhash64("node", F.least("_own", "_other"), F.greatest("_own", "_other"))
    return links.unionByName(compare(pairs.withColumn("node", node).select(small.columns)))


def likely_links(nodes: DataFrame) -> DataFrame:
    """(a, b): links that hold together all documents of a node whose tokens agree often enough; ``a`` is a group's smallest id."""

    def run(batches):
        for rows, cuts in whole_groups(batches):
            ids, tokens = rows.column(1).to_numpy(), utf8(rows.column(2))[0].reshape(-1, TOKENS)
            sizes = np.diff(cuts)
            first = np.repeat(cuts[:-1], sizes)
            near = np.concatenate([np.count_nonzero(tokens[i:i + 8192] == tokens[first[i:i + 8192]], axis=1) for i in range(0, len(ids), 8192)]) >= LIKELY
            root = np.where(near, first, np.arange(len(ids)))
            open_ = np.flatnonzero((np.add.reduceat(~near, cuts[:-1]) > 0) & (sizes > 2))
            for g in open_.tolist():
                own = tokens[cuts[g]:cuts[g + 1]]
                root[cuts[g]:cuts[g + 1]] = cuts[g] + search_groups(len(own), lambda i, others: np.count_nonzero(own[others] == own[i], axis=1) >= LIKELY)
            moved = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[root[moved]]), pa.array(ids[moved])], names=["a", "b"])

    return nodes.select("node", "id", "tokens").repartition("node").sortWithinPartitions("node", "id").mapInArrow(run, "a long, b long")


def confirmed_links(nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between documents of a node, confirmed on full shingle sets, that join all it links; ``a`` is a group's smallest id.

    ``nodes`` has (node, id, words, tokens, text). Rows whose text isn't the one named by ``words`` are left out.
    """

    def run(batches):
        for rows, cuts in whole_groups(batches):
            for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                yield confirm(rows.slice(start, stop - start))

    def confirm(rows):
        ids, names = rows.column(1).to_numpy(), rows.column(2).to_pylist()
        words, at = word_hashes(*utf8(rows.column(4)))
        found, ends = shingle_hashes(words, at)
        taken, sets, keep = set(), [], []
        for i, name in enumerate(names):
            if name not in taken and hashlib.blake2b(words[at[i]:at[i + 1]].tobytes(), digest_size=16).digest() == name:
                taken.add(name)
                keep.append(i)
                sets.append(np.unique(found[ends[i]:ends[i + 1]]))
        ids = ids[keep]
        tokens = utf8(rows.column(3))[0].reshape(-1, TOKENS)[keep]
        size = np.array([len(s) for s in sets], np.int64)
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1] if sets else np.zeros(0, np.int64)
        offset = np.concatenate([[0], np.cumsum(size)])
        mark = np.zeros(len(codes), bool)

        def similar(i, others):
            out = np.zeros(len(others), bool)
            likely = np.flatnonzero(np.count_nonzero(tokens[others] == tokens[i], axis=1) >= LIKELY)
            own = codes[offset[i]:offset[i + 1]]
            mark[own] = True
            for k in likely.tolist():
                j = others[k]
                if 100 * min(size[i], size[j]) >= percent * max(size[i], size[j]):
                    both = int(np.count_nonzero(mark[codes[offset[j]:offset[j + 1]]]))
                    out[k] = 100 * both >= percent * (size[i] + size[j] - both)
            mark[own] = False
            return out

        root = search_groups(len(ids), similar)
        moved = root != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[root[moved]]), pa.array(ids[moved])], names=["a", "b"])

    return nodes.select("node", "id", "words", "tokens", "text").repartition("node").sortWithinPartitions("node", "id").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, kept, group) for every row with ``doc_id`` and ``text``.

    Documents whose shingle sets have a Jaccard similarity of ``percent`` or more are linked;
    ``component_id`` is the smallest doc_id that links reach, ``group`` a number that no other group
    has, also where doc_ids are null or repeated. Words are split at white space, A-Z count as
    a-z. A text with fewer than five words is one shingle; one without words, or null, links with
    nothing. Documents with equal words are compared once, whatever their number.
    """
    rows = stored(sketches(docs), "sketches")
    kinds = rows.where("n_shingles > 0").groupBy("words").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"), F.first("roots").alias("roots"))
    kinds = stored(kinds.select("*", "least.doc_id", "least.text_hash", F.monotonically_increasing_id().alias("id")).drop("least"), "distinct-texts")
    roots = kinds.select("id", "tokens", F.posexplode("roots").alias("_tree", "_root")).select(F.xxhash64("_tree", "_root").alias("node"), "id", "tokens")
    families = components(node_links(roots, F.lit(1), NODE_DOCS, likely_links))
    members = families.join(kinds, families["node"] == kinds["id"]).select(F.col("component").alias("family"), "id", "doc_id", "text_hash", "words", "tokens", "n_shingles")
    weights = members.groupBy("family").agg(F.sum("n_shingles").alias("_all"))
    # A family that fits one task is a node; a larger one is branched anew by several trees.
    trees = F.when(F.col("_all") > NODE_SHINGLES, F.sequence(F.lit(1), F.lit(TREES))).otherwise(F.array(F.lit(0)))
    starts = members.join(weights, "family").withColumn("_tree", F.explode(trees)).withColumn("node", F.xxhash64("family", "_tree")).drop("_all", "_tree", "family")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.concat("text", F.lit(" ")).alias("text")).alias("t")
    named_text = F.col("n.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("n.text_hash") == F.col("t.text_hash"))
    groups = components(node_links(starts, F.col("n_shingles"), NODE_SHINGLES, lambda nodes: confirmed_links(nodes.alias("n").join(texts, named_text), percent)))
    named = kinds.join(groups, kinds["id"] == groups["node"], "left").select("words", "doc_id", F.coalesce("component", "id").alias("group"))
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = named.join(least, "group").select("words", "component_id", "group")
    component = F.when(F.col("words").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    group = F.coalesce("group", -1 - F.monotonically_increasing_id())
    return rows.join(found, "words", "left").select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), group.alias("group"))
