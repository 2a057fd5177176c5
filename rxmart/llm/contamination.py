"""Benchmark items inside documents, with edits.

An item with an error budget of k edits is cut into k + 1 pieces. Wherever the item occurs with at
most k edits, one piece occurs unchanged (pigeonhole). An automaton finds all pieces in one pass over
a text; each hit is verified by Myers' bit-parallel edit distance in the window around it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.05
BLOCK_CHARS = 8_000_000


def words_only(text: Column) -> Column:
    """Lower case, one blank around each run of letters and digits."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+", " ")


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """The item cut into ``errors + 1`` parts of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_distance(item: str, window: str, limit: int) -> int:
    """The fewest edits between ``item`` and any part of ``window``; ``limit + 1`` if there are more than ``limit``."""
    size = len(item)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, now, best = full, 0, size, limit + 1
    for c in window:
        same = masks.get(c, 0)
        zero = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(zero | up) & full, up & zero
        now += bool(rise & top) - bool(fall & top)
        best = min(best, now)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(zero | rise) & full, rise & zero
    return best


def matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, keep: list[str] | None = None) -> DataFrame:
    """Add ``matches`` to the documents: an array of (item_id, errors), by item_id, empty if none is found.

    ``benchmark`` has ``item_id`` and ``text``. Letters, digits and their order count, case and
    punctuation don't. Items are taken in blocks that fit a task's memory, each block in one pass over
    the texts, so a benchmark may have any size. Items and texts that are null or have no letters or
    digits match nothing. An item of few characters allows no edits and matches wherever its words stand, so a
    one-word item marks every document with that word: leave such items out of ``benchmark``. ``keep`` names the columns to return beside ``matches`` (all by default).
    """
    keep = [c for c in (keep or docs.columns) if c != "matches"]
    out = docs.select(*keep, words_only(F.col("text")).alias("__words"), F.array().cast("array<struct<item_id:long,errors:int>>").alias("matches"))
    block, held = [], 0
    items = benchmark.select("item_id", words_only(F.col("text")).alias("words")).where(F.length("words") > 1)
    for row in items.toLocalIterator():
        block.append((row.item_id, row.words))
        held += len(row.words)
        if held >= BLOCK_CHARS:
            out, block, held = search(out, block, error_rate), [], 0
    return (search(out, block, error_rate) if block else out).drop("__words")


def search(docs: DataFrame, items: list[tuple[int, str]], error_rate: float) -> DataFrame:
    """One pass: append what is found of ``items`` in ``__words`` to ``matches``."""
    names = docs.columns
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("errors", pa.int32())]))
    known = docs.sparkSession.sparkContext.broadcast(items)  # BLOCK_CHARS at most, but for a longer single item

    def run(batches):
        import ahocorasick

        budget = [int(len(words) * error_rate) for _, words in known.value]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, words) in enumerate(known.value):
            for offset, piece in pieces(words, budget[i]):
                places.setdefault(piece, []).append((i, offset))
        automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            automaton.add_word(piece, (len(piece), where))
        automaton.make_automaton()

        def found(text: str, before: list) -> list:
            best: dict[int, int] = {}
            tried: dict[int, int] = {}
            for end, (length, where) in automaton.iter(text):
                for i, offset in where:
                    start = end + 1 - length - offset  # of the item, if nothing was inserted or lost before the piece
                    if best.get(i) == 0 or start == tried.get(i) or start < -budget[i]:
                        continue
                    tried[i] = start
                    item_id, words = known.value[i]
                    low, high = max(0, start - budget[i]), start + len(words) + budget[i]
                    errors = 0 if text.startswith(words, max(0, start)) else least_distance(words, text[low:high], budget[i])
                    if errors <= budget[i]:
                        best[i] = min(errors, best.get(i, errors))
            if not best:
                return before
            return sorted([*before, *({"item_id": known.value[i][0], "errors": e} for i, e in best.items())], key=lambda m: (m["item_id"] is None, m["item_id"]))

        for batch in batches:
            texts = batch.column(len(names) - 2).to_pylist()
            old = batch.column(len(names) - 1).to_pylist()
            new = pa.array([found(t, m) if t else m for t, m in zip(texts, old)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], new], names=names)

    return docs.mapInArrow(run, docs.schema)
