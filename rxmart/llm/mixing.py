"""Mixing sources to target weights by drawing fixed-length blocks.

The words of a source form one stream, cut into blocks of equal length. Every output shard gets a
multinomial draw of blocks per source; the n-th draw from a source is mapped to a block by a
pseudorandom permutation of its block numbers, a new one for each pass over the source. So a pass
uses every block once before any is used again, and equal inputs give equal mixes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxmart.llm.columns import dealt, few_rows, stored, utf8

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARDS = 16
PASSES = 3
CHUNKS = 1024  # parts in which a source's stream is laid out
DRAWS = 1 << 16
ROUNDS = 24
BATCH_BYTES = 1 << 24  # of text that leave a task at once


def targets(sizes: list[int], weights: list[float], passes: float = PASSES) -> list[float]:
    """Words to take from each source: the total shared by weight, no more than ``passes`` times a source.

    What a full source can't give is shared again among the others.
    """
    size, weight = np.array(sizes, float), np.array(weights, float)
    limit, out, open_ = passes * size, np.zeros(len(size)), size > 0
    left = size.sum()
    while open_.any():
        share = left * weight * open_ / (weight * open_).sum()
        full = open_ & (share >= limit)
        if not full.any():
            out[open_] = share[open_]
            break
        out[full] = limit[full]
        left -= limit[full].sum()
        open_ &= ~full
    return out.tolist()


def draw_counts(totals: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks per shard and source: multinomial draws, held to the sources' totals."""
    rng, left = np.random.default_rng(seed), np.array(totals, np.int64)
    out = np.zeros((shards, len(left)), np.int64)
    for shard in range(shards):
        room = int(left.sum()) // (shards - shard)
        if room:
            out[shard] = np.minimum(rng.multinomial(room, left / left.sum()), left)
            for source in np.argsort(out[shard] - left):  # what the limits took away comes from what has most left
                out[shard, source] += (more := min(int(left[source] - out[shard, source]), room - int(out[shard].sum())))
                if not more:
                    break
            left -= out[shard]
    return out


def permute(at: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 applied to ``at`` (rounds that swap a number with its mirror, or not)."""
    x = at.astype(np.int64)
    keys = np.random.default_rng(key)
    for _ in range(ROUNDS):
        turn, salt = int(keys.integers(n)), keys.integers(1 << 63, dtype=np.uint64)
        other = (turn - x) % n
        mixed = (np.maximum(x, other).astype(np.uint64) + salt) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        x = np.where(mixed >> np.uint64(63), other, x)
    return x


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a row number ``_id`` of its own; the number holds as the stored rows don't change."""
    return stored(docs.withColumn("_id", F.monotonically_increasing_id()), "mix-rows")


def measured(doc_id: str, text: str, source: str) -> list[Column]:
    """What laying out a row needs: its id, source, words (``size``) and a hash that orders rows with equal ids."""
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return [F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"), F.xxhash64(text).alias("_tie")]


def laid_out(rows: DataFrame) -> tuple[DataFrame, list[str | None], list[int]]:
    """Every row with its place in its source's word stream; the sources (code point order, null last) and their words.

    Takes the ``measured`` columns, which are small: texts take no part. Adds the source's number
    ``_source`` and the row's first word ``_start``. The stream is laid out in ``CHUNKS`` parts, so no
    task holds a whole source.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "_tie"), F.lit(CHUNKS)).cast("int"))
    sums = rows.groupBy("source", "_chunk").agg(F.sum("size").alias("words")).toPandas()  # sources x CHUNKS at most
    names = sorted({s for s in sums["source"] if isinstance(s, str)}) + [None] * bool(sums["source"].isna().any())
    number = {s: i for i, s in enumerate(names)}
    sums["_source"] = [number[s if isinstance(s, str) else None] for s in sums["source"]]
    sums = sums.sort_values(["_source", "_chunk"])
    sums["_before"] = sums.groupby("_source")["words"].cumsum() - sums["words"]
    parts = few_rows(spark, list(zip([names[i] for i in sums["_source"]], *(sums[c].tolist() for c in ("_source", "_chunk", "_before")))),
                     "_name string, _source int, _part int, _before long")
    order = Window.partitionBy("source", "_chunk").orderBy("doc_id", "_tie", "_id")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.withColumn("_within", before) \
        .join(F.broadcast(parts), F.col("source").eqNullSafe(F.col("_name")) & (F.col("_chunk") == F.col("_part"))) \
        .withColumn("_start", F.col("_before") + F.col("_within")).drop("_name", "_part", "_before", "_within", "_tie", "_chunk")
    words = sums.groupby("_source")["words"].sum() if len(sums) else {}
    return placed, names, [int(words[i]) for i in range(len(names))]


def draws(spark, words: list[int], wanted: list[float], block: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """A row per block drawn: (_source, _block, shard, slot)."""
    blocks = [-(-w // block) for w in words]
    totals = [min(PASSES * b, round(t * b / w)) if w else 0 for w, b, t in zip(words, blocks, wanted)]
    counts = draw_counts(totals, shards, seed)
    firsts, slots = np.cumsum(counts, 0) - counts, np.cumsum(counts, 1) - counts
    runs = [(s, blocks[s], shard, int(firsts[shard, s]) + at, int(slots[shard, s]) + at, min(DRAWS, int(counts[shard, s]) - at))
            for shard in range(shards) for s in range(len(words)) for at in range(0, int(counts[shard, s]), DRAWS)]

    def expand(batches):
        for batch in batches:
            for source, n, shard, first, slot, count in zip(*(c.to_pylist() for c in batch.columns)):
                use = first + np.arange(count)
                found = np.concatenate([permute(use[use // n == turn] % n, n, hash((seed, source, int(turn))) & 0x7FFFFFFF) for turn in np.unique(use // n)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(count, source, np.int32)), pa.array(found), pa.array(np.full(count, shard, np.int32)), pa.array(slot + np.arange(count))],
                                                 names=["_source", "_block", "shard", "slot"])

    table = few_rows(spark, runs, "source int, blocks long, shard int, first long, slot long, n int")
    return dealt(table, -(-sum(totals) // DRAWS), "shard", "source", "first").mapInArrow(expand, "_source int, _block long, shard int, slot long")


def plan(rows: DataFrame, weights=lambda i: i % 3 + 1, block: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows laid out with their source's size and target, the parts of them in each block, and the blocks drawn.

    ``weights`` gives a source's weight by its position. A part has its row's ``_id`` and place ``_start`` in the source,
    and the words ``first`` to ``last`` (exclusive) of the row that lie in the block. Parts and draws
    meet by source and block number.
    """
    placed, names, words = laid_out(rows)
    wanted = targets(words, [weights(i) for i in range(len(names))])
    known = few_rows(rows.sparkSession, [(i, w, float(t)) for i, (w, t) in enumerate(zip(words, wanted))], "_source int, source_size long, target double")
    placed = placed.join(F.broadcast(known), "_source")
    end = F.col("_start") + F.col("size") - 1
    pieces = placed.where(F.col("size") > 0).select("_source", "_id", "_start", "size", F.explode(F.sequence(F.floor(F.col("_start") / block), F.floor(end / block))).alias("_block"))
    first = F.greatest(F.col("_block") * block - F.col("_start"), F.lit(0))
    last = F.least((F.col("_block") + 1) * block - F.col("_start"), F.col("size"))
    parts = pieces.select("_source", "_block", "_id", "_start", first.alias("first"), last.alias("last"))
    # The draws grow out of a few rows, whose size would wrongly suggest a broadcast.
    return placed, parts, draws(rows.sparkSession, words, wanted, block, shards, seed).hint("merge")


def mix_counts(docs: DataFrame, **how) -> DataFrame:
    """Per document: its words (``size``), its source's words and target, and its words in all output shards (``taken``).

    A text without words, or null, has size 0 and nothing is taken from it. Takes the options of ``plan``.
    """
    placed, parts, drawn = plan(numbered(docs.select(*measured("doc_id", "text", "source"))), **how)
    taken = parts.join(drawn, ["_source", "_block"]).groupBy("_id").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return placed.join(taken, "_id", "left").select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def word_ends(text: np.ndarray) -> np.ndarray:
    """Where the words of a UTF-8 text end, after a 0. A word takes the white space before it along."""
    gap = (text == 32) | ((text >= 9) & (text <= 13))
    return np.concatenate([[0], np.flatnonzero(~gap & np.append(gap[1:], True)) + 1])


def cut_parts(batches):
    """Arrow batches of (text, parts) to batches of (_source, _block, _start, text), a row per part."""
    for batch in batches:
        raw, at = utf8(batch.column(0))
        for i, parts in enumerate(batch.column(1)):
            text, parts = raw[at[i]:at[i + 1]], parts.as_py()
            ends = word_ends(text)
            found = [text[ends[p["first"]]:ends[p["last"]]].tobytes().decode() for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in parts], t) for k, t in (("_source", pa.int32()), ("_block", pa.int64()), ("_start", pa.int64()))] + [pa.array(found, pa.string())],
                                             names=["_source", "_block", "_start", "text"])


def packed_shards(docs: DataFrame, **how) -> DataFrame:
    """(shard, slot, source, text): the output shards, a row for each block drawn, ``slot`` counting from 0 in each shard.

    A block has ``block`` words of its source, fewer at the source's end. Documents within it are parted by a
    line end. Takes the options of ``plan``.
    """
    rows = numbered(docs.select("doc_id", "text", "source"))
    placed, parts, drawn = plan(rows.select("_id", *measured("doc_id", "text", "source")), **how)
    of_row = parts.groupBy("_id").agg(F.collect_list(F.struct("_source", "_block", "_start", "first", "last")).alias("parts"))
    cut = rows.join(of_row, "_id").select("text", "parts").mapInArrow(cut_parts, "_source int, _block long, _start long, text string")
    texts = F.transform(F.array_sort(F.collect_list(F.struct("_start", "text"))), lambda p: p["text"])
    blocks = cut.groupBy("_source", "_block").agg(F.array_join(texts, "\n").alias("text"))
    names = placed.select("_source", "source").distinct()
    return drawn.join(blocks, ["_source", "_block"]).join(names, "_source").select("shard", "slot", "source", "text")


def cut_text(text: np.ndarray, spans: list[dict]) -> list[bytes]:
    """The UTF-8 text once for each pass over any of its words, with the words taken in that pass; taken whole, it is unchanged."""
    ends = word_ends(text)
    out = []
    for turn in range(1, max(s["uses"] for s in spans) + 1):
        taken = [s for s in spans if s["uses"] >= turn]
        whole = sum(s["last"] - s["first"] for s in taken) == len(ends) - 1
        out.append(text.tobytes() if whole else b"".join(text[ends[s["first"]]:ends[s["last"]]].tobytes() for s in taken))
    return out


def cut_documents(batches):
    """Arrow batches of (spans, text, other columns) to batches of (text, other columns), a row per pass."""
    for batch in batches:
        raw, ends = utf8(batch.column(1))
        rows, texts, held = [], [], 0
        for i in range(batch.num_rows):
            found = cut_text(raw[ends[i]:ends[i + 1]], batch.column(0)[i].as_py())
            rows += [i] * len(found)
            texts += found
            held += sum(map(len, found))
            if held >= BATCH_BYTES or i == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), batch.column(2).take(pa.array(rows))], names=["text", "_rest"])
                rows, texts, held = [], [], 0


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document appears once for each pass of the mix over any of its words, with the words taken in
    that pass; taken whole, its text is unchanged. ``n_chars``, if there, is counted anew. A document
    without words, or none of whose words are drawn, doesn't appear.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("_rest")
    rows = numbered(docs.select("text", rest))
    _, pieces, drawn = plan(rows.select("_id", *measured("_rest.doc_id", "text", "_rest.source")), **how)
    spans = pieces.join(drawn.groupBy("_source", "_block").agg(F.count(F.lit(1)).alias("uses")).hint("merge"), ["_source", "_block"])
    parts = spans.groupBy("_id").agg(F.array_sort(F.collect_list(F.struct("first", "last", "uses"))).alias("_spans"))
    schema = StructType([rows.schema["text"], rows.schema["_rest"]])
    out = rows.join(parts, "_id").select("_spans", "text", "_rest").mapInArrow(cut_documents, schema)
    anew = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*[anew.get(c, F.col("_rest")[c]).alias(c) for c in docs.columns])
