"""Texts rearranged so that a model learns to fill in a missing middle.

A text's possible cuts, the ends of its tokens, are held in a compressed set of offsets: blocks of
65,536 offsets, each stored as a sorted array, a bitmap or runs, whichever is smallest. Running
counts over the blocks lead from "the k-th cut" to its offset without a walk over the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmart.llm.columns import utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 1 << 16

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


class CutSet:
    """An ordered set of offsets that answers which is the k-th smallest."""

    def __init__(self, offsets: np.ndarray):
        """``offsets`` are distinct and ascending."""
        block = offsets // BLOCK
        first = np.flatnonzero(np.diff(block, prepend=-1))
        self.bases = block[first] * BLOCK
        self.counts = np.append(first, len(offsets))[1:]  # offsets up to the end of each block
        self.blocks = [self.pack(part) for part in np.split(offsets % BLOCK, first[1:])] if len(offsets) else []

    @staticmethod
    def pack(low: np.ndarray) -> tuple[str, np.ndarray, np.ndarray | None]:
        """The block's kind, its content and, for bitmap and runs, running counts over that content."""
        starts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        size = {"array": 2 * len(low), "bitmap": BLOCK // 8, "runs": 4 * len(starts)}
        kind = min(size, key=size.get)
        if kind == "array":
            return kind, low.astype(np.uint16), None
        if kind == "runs":
            return kind, low[starts].astype(np.uint16), starts
        flags = np.zeros(BLOCK, bool)
        flags[low] = True
        bits = np.packbits(flags, bitorder="little")
        return kind, bits, np.cumsum(np.bitwise_count(bits), dtype=np.int64)

    def select(self, k: int) -> int:
        """The k-th smallest offset, counted from 1; 0 for k = 0."""
        if k == 0:
            return 0
        i = int(np.searchsorted(self.counts, k))
        kind, content, counts = self.blocks[i]
        rank = k - 1 - (int(self.counts[i - 1]) if i else 0)
        if kind == "array":
            low = int(content[rank])
        elif kind == "runs":
            run = int(np.searchsorted(counts, rank, side="right")) - 1
            low = int(content[run]) + rank - int(counts[run])
        else:
            byte = int(np.searchsorted(counts, rank, side="right"))
            before = int(counts[byte - 1]) if byte else 0
            low = byte * 8 + int(np.flatnonzero(np.unpackbits(content[byte:byte + 1], bitorder="little"))[rank - before])
        return int(self.bases[i]) + low


def token_ends(text: np.ndarray) -> np.ndarray:
    """Where the tokens of a UTF-8 text end, in characters. A token is a run of letters A-Z and a-z or any one other character."""
    letters = LETTER[text[(text & 0xC0) != 0x80]]
    return np.append(np.flatnonzero(~(letters[1:] & letters[:-1])) + 1, len(letters)) if len(letters) else np.zeros(0, np.int64)


def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of tokens, and the offsets of two cuts that the draws ``first`` and ``second`` pick among all of them."""
    data, at = utf8(text)
    out = np.zeros((3, len(text)), np.int64)
    for i, draws in enumerate(zip(first.to_numpy().tolist(), second.to_numpy().tolist())):
        ends = token_ends(data[at[i]:at[i + 1]])
        places, n = CutSet(ends), len(ends)
        out[:, i] = n, *(places.select(k) for k in sorted(draw % (n + 1) for draw in draws))
    return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int32())], names=["tokens", "low", "high"])


def draw(name: Column, i: int) -> Column:
    """The i-th of eight random numbers below 2**32 that belong to a name."""
    return F.conv(F.substring(F.sha2(name, 256), 8 * i + 1, 8), 16, 10).cast("long")


def rearrange(docs: DataFrame, seed: str = "1", plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row with ``doc_id`` and ``text``.

    Two random cuts between the ``n`` tokens give prefix, middle and suffix. ``plain`` percent of the texts stay as
    they are, as do empty texts and those that hold a marker. Of the others, ``suffix_first`` percent become
    ``<S>suffix<P>prefix<M>middle`` (spm), the rest ``<P>prefix<S>suffix<M>middle`` (psm).

    The draws depend on ``seed`` and doc_id alone: reruns agree, and rows with equal ids and texts come out alike.
    A null text counts as empty, a null doc_id as an id of no characters. Other columns are left out. An empty table
    gives no rows.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *[draw(name, i).alias(f"draw{i}") for i in range(4)])
    cut = drawn.withColumn("cut", F.arrow_udf(cuts, "tokens long, low int, high int")("text", "draw0", "draw1"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= 100 - plain), "plain")
            .when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm"))
    length = F.col("cut.high") - F.col("cut.low")
    before = F.substring("text", F.lit(1), F.col("cut.low"))
    within = F.substring("text", F.col("cut.low") + 1, length)
    after = F.substring("text", F.col("cut.high") + 1, F.length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), before, F.lit(SUFFIX), after, F.lit(MIDDLE), within))
              .otherwise(F.concat(F.lit(SUFFIX), after, F.lit(PREFIX), before, F.lit(MIDDLE), within)))
    cutting = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", F.col("cut.tokens").alias("n"), "form", F.when(cutting, F.col("cut.low")).cast("long").alias("prefix_chars"),
        F.when(cutting, length).cast("long").alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    one, two, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))
