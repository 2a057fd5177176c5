"""Language identification by prediction by partial matching.

Every language gets a variable-order tree of byte contexts. The code length of a byte is that of
its longest context in which the language has seen it, plus the escapes from all longer contexts.
The counts are frozen after training, so a byte's code length depends on the few bytes before it
alone; the trees of all languages share one set of nodes and whole columns are scored at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmart.llm.columns import few_rows, utf8

UNKNOWN = "und"
ORDER = 3  # bytes of context
PAD = " " * (ORDER + 1)
BYTES_PER_LANGUAGE = 1_000_000
PIECE = 2000  # characters of a long text that are sampled together
STEP = 1 << 20  # bytes scored at once


@dataclass
class ContextTrees:
    """Frozen statistics of all languages.

    ``symbols`` maps bytes to a small alphabet (0: never seen). ``child[node * width + symbol]`` is
    the node of the string one symbol longer to the left, 0 if no language has it. Per node and
    language, ``cost`` is the code length in bits of the string's last symbol after the others, and
    ``escapes`` the bits of leaving this context and every shorter one.
    """

    languages: list[str]
    symbols: np.ndarray
    width: int
    child: np.ndarray
    cost: np.ndarray
    escapes: np.ndarray


def _prepared(text: Column) -> Column:
    """Lower case, after blanks that stand for the context before the first byte."""
    return F.concat(F.lit(PAD), F.lower(text))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """Counts of byte strings of ``ORDER + 1`` bytes per language: (lang, gram, n)."""

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            data, ends = utf8(batch.column(1))
            if not len(data):
                continue
            row = np.repeat(np.arange(len(langs)), np.diff(ends))
            inside = np.arange(len(data)) - ends[row] >= ORDER
            gram = np.zeros(len(data), np.int64)
            for back in range(ORDER + 1):
                gram[back:] |= data[:len(data) - back].astype(np.int64) << (8 * back)
            names, lang = np.unique(langs.astype(str), return_inverse=True)
            keys, n = np.unique((lang[row][inside] << 32) | gram[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[keys >> 32], pa.string()), pa.array(keys & 0xFFFFFFFF, pa.int64()), pa.array(n, pa.int64())],
                names=["lang", "gram", "n"])

    texts = labelled.select("lang", _prepared(F.col("text")).alias("text"))
    return texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_trees(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> ContextTrees:
    """Trees from counted byte strings; ``lang`` holds positions in ``languages``.

    A string is keyed with its last symbol first, so that dropping the leftmost symbol is a
    division and dropping the last one a remainder.
    """
    parts = np.stack([(gram >> (8 * back)) & 0xFF for back in range(ORDER + 1)]) if len(gram) else np.zeros((ORDER + 1, 0), np.int64)
    seen = np.unique(parts)
    symbols = np.zeros(256, np.uint8)
    symbols[seen[:255]] = np.arange(1, len(seen[:255]) + 1)
    width = int(symbols.max()) + 1
    parts = symbols[parts].astype(np.int64)
    keys, counts = [np.zeros(1, np.int64)], [None]
    for depth in range(1, ORDER + 2):
        key, context = np.zeros(len(gram), np.int64), np.zeros(len(gram), np.int64)
        for back in range(depth):
            key = key * width + parts[back]
        for back in range(1, min(depth, ORDER) + 1):  # strings that only ever stand before a symbol
            context = context * width + parts[back]
        level = np.unique(np.concatenate([key, context]) if depth <= ORDER else key)
        table = np.zeros((len(level), len(languages)))
        np.add.at(table, (np.searchsorted(level, key), lang), n)
        keys.append(level)
        counts.append(table)
    start = np.cumsum([0, *map(len, keys)])
    cost = np.zeros((start[-1], len(languages)), np.float32)
    escapes = np.zeros_like(cost)
    child = np.zeros(start[ORDER + 1] * width, np.int32)
    cost[0] = 8.0
    for depth in range(1, ORDER + 2):
        key, table, above = keys[depth], counts[depth], keys[depth - 1]
        context = np.searchsorted(above, key % width ** (depth - 1))
        total, kinds = np.zeros((len(above), len(languages))), np.zeros((len(above), len(languages)))
        np.add.at(total, context, table)
        np.add.at(kinds, context, table > 0)
        leave = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0.0)
        at = slice(start[depth - 1], start[depth])
        if depth > 1:
            shorter = start[depth - 2] + np.searchsorted(keys[depth - 2], above // width)
            escapes[at] = escapes[shorter] + leave
        else:
            escapes[at] = leave
        parent = start[depth - 1] + np.searchsorted(above, key // width)
        child[parent * width + key % width] = np.arange(start[depth], start[depth + 1])
        with np.errstate(divide="ignore", invalid="ignore"):
            own = -np.log2(table / (total + kinds)[context])
        cost[start[depth]:start[depth + 1]] = np.where(table > 0, own, leave[context] + cost[parent])
    return ContextTrees(languages, symbols, width, child, cost, escapes)


def fair_share(sizes: list[tuple[int, int]], limit: int) -> float:
    """The most bytes that each document may give for all to give ``limit``; ``sizes`` has documents and bytes by groups of like documents."""
    left, docs = float(limit), sum(n for n, _ in sizes)
    for n, held in sorted(sizes, key=lambda s: s[1] / s[0]):
        if held / n > left / docs:
            return left / docs
        left, docs = left - held, docs - n
    return float("inf")


def sample(known: DataFrame, limit: int) -> DataFrame:
    """(lang, text): about ``limit`` bytes of every language that has more, in pieces spread over its documents.

    Short documents are taken whole before long ones give more, so neither few long documents nor
    many short ones are passed over.
    """
    size = F.octet_length("text")
    groups: dict[str, list[tuple[int, int]]] = {}
    for r in known.groupBy("lang", F.length(F.bin(size)).alias("digits")).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("held")).toLocalIterator():
        groups.setdefault(r.lang, []).append((r.n, r.held))
    most = few_rows(known.sparkSession, [(lang, fair_share(sizes, limit)) for lang, sizes in groups.items()], "lang string, most double")
    share = F.col("most") / F.greatest(size, F.lit(1))
    last = F.greatest(F.ceil(F.length("text") / PIECE) - 1, F.lit(0))
    drawn = lambda i: F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64), size, i), F.lit(1_000_003)) < share * 1_000_003
    chosen = F.when(share < 1, F.filter(F.sequence(F.lit(0).cast("long"), last.cast("long")), drawn))

    # Cut in SQL: a second Python step in the task that counts would double its Python processes and their memory.
    pieces = F.transform("places", lambda i: F.substring("text", (i * PIECE + 1).cast("int"), F.lit(PIECE)))
    rows = known.join(F.broadcast(most), "lang").select("lang", "text", chosen.alias("places"))
    return rows.select("lang", F.explode(F.when(F.col("places").isNull(), F.array("text")).otherwise(pieces)).alias("text"))


def train(labelled: DataFrame, bytes_per_language: int = BYTES_PER_LANGUAGE) -> ContextTrees:
    """Trees from rows with ``doc_id``, ``text`` and ``lang``.

    Of a language with more text than ``bytes_per_language``, about that many bytes are read; the
    model's size doesn't grow with the table.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = gram_counts(sample(known, bytes_per_language)).toArrow()
    names = np.array(counts["lang"].to_pylist(), dtype=str)
    languages, lang = np.unique(names, return_inverse=True)
    return build_trees(languages.tolist(), lang, counts["gram"].to_numpy(), counts["n"].to_numpy())


def code_lengths(trees: ContextTrees, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bits of every row under every language. Rows begin with ``PAD``, which is context and costs nothing."""
    bits = np.zeros((len(ends) - 1, len(trees.languages)))
    width, child = trees.width, trees.child
    for start in range(0, len(data), STEP):
        stop, lead = min(start + STEP, len(data)), min(start, ORDER + 1)
        symbol = trees.symbols[data[start - lead:stop]].astype(np.int32)
        node = child[symbol]
        levels = [np.zeros_like(node), node]
        for back in range(1, ORDER + 1):
            node = np.concatenate([np.zeros(back, np.int32), child[levels[-1][back:] * width + symbol[:-back]]]) if len(symbol) > back else np.zeros_like(node)
            node[levels[-1] == 0] = 0
            levels.append(node)
        depth = np.zeros(len(symbol), np.int8)
        deepest = np.zeros_like(node)
        for level in range(1, ORDER + 2):
            found = levels[level] > 0
            deepest[found] = levels[level][found]
            depth[found] = level
        cost = trees.cost[deepest]
        short = np.flatnonzero(depth[1:] <= ORDER) + 1  # the full context or part of it never had this symbol
        before = np.zeros(len(short), np.int32)
        matched = np.zeros(len(short), np.int32)
        for level in range(1, ORDER + 1):
            at = levels[level][short - 1]
            before = np.where(at > 0, at, before)
            matched = np.where(depth[short] == level + 1, at, matched)
        extra = trees.escapes[before] - trees.escapes[matched]
        extra[depth[short] == 0] = trees.escapes[before[depth[short] == 0]]
        cost[short] += extra
        rows = np.arange(np.searchsorted(ends, start, "right") - 1, np.searchsorted(ends, stop, "left"))
        low = np.clip(np.maximum(ends[rows] + len(PAD), start), None, stop) - (start - lead)
        high = np.maximum(np.minimum(ends[rows + 1], stop) - (start - lead), low)
        full = high > low
        if full.any():
            cuts = np.stack([low[full], high[full]], 1).ravel()
            sums = np.add.reduceat(np.concatenate([cost, np.zeros((1, cost.shape[1]), np.float32)]).astype(np.float64), cuts, axis=0)[::2]
            bits[rows[full]] += sums
    return bits


def predict(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to rows that have ``text``.

    ``score`` is the predicted language's posterior under equal priors. A text that is null or has
    no letters gets language ``und`` and score 0, as does every text if nothing was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(vars(trees))
    keep = [c for c in docs.columns if c not in ("lang_pred", "score", "bits_per_byte")]
    at = len(keep)

    def score(batches):
        trees = ContextTrees(**model.value)
        names = np.array([*trees.languages, UNKNOWN])
        for batch in batches:
            data, ends = utf8(batch.column(at))
            known = np.diff(ends) > len(PAD)
            best, share, rate = np.full(len(known), len(names) - 1), np.zeros(len(known)), np.zeros(len(known))
            if trees.languages and known.any():
                bits = code_lengths(trees, data, ends)
                least = bits.min(1)
                rate = np.where(known, least / np.maximum(np.diff(ends) - len(PAD), 1), 0.0)
                share = np.where(known, 1 / np.exp2(least[:, None] - bits).sum(1), 0.0)
                best = np.where(known, bits.argmin(1), best)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array(names[best], pa.string()), pa.array(share), pa.array(rate)],
                names=[*keep, "lang_pred", "score", "bits_per_byte"])

    scored = F.when(F.col("text").rlike(r"\p{L}"), _prepared(F.col("text")))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(keep).schema),
                        "lang_pred string", "score double", "bits_per_byte double"])
    return docs.select(*keep, scored.alias("__scored")).mapInArrow(score, schema)
