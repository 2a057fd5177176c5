"""Quality rules kept as a ledger: every rule judged once per text, every decision derived from the result.

A ledger row holds a text's measurements and one bit for each rule that it fails. Which texts stay is then a
matter of masks: a policy names the rules that count, policies can change without reading texts again,
and the effect of each rule on its own follows from counts of equal bit patterns.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmart.llm.columns import utf8

WINDOW = 8  # words
BLANKS = b" \t\n\v\f\r"
WORD = re.compile(rb"[^ \t-\r]+")
CONTINUED = bytes(range(128, 192))  # bytes of a character after its first
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + CAPITALS.lower()
FACTORS = np.random.default_rng(8).integers(1, 1 << 63, WINDOW) | 1

# When a text fails. The order gives the bits: new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines",
    "stutter": "100 * n_stutters > 20 * n_words",
    "capitals": "100 * n_capitals > 50 * n_letters",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

# The rules that count, by version. A published version stays as it is; changes get a new one.
POLICIES = {
    "1": ("few_words", "repeated_passages"),
    "2": tuple(RULES),
}

MEASURES = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "characters in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_lines": "lines with a word",
    "n_dup_lines": "those equal to an earlier line",
    "n_repeat_words": "words within runs of eight words that the text holds twice or more",
    "n_stutters": "words equal to the word before",
    "n_letters": "letters A-Z and a-z",
    "n_capitals": "letters A-Z",
}


def count(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def repeated(words: np.ndarray) -> int:
    """How many of the words, given as hashes, lie in a run of ``WINDOW`` words that occurs twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    runs = np.zeros(n, np.int64)
    for i, factor in enumerate(FACTORS):
        runs += words[i:i + n] * factor
    _, kind, copies = np.unique(runs, return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(copies[kind] > 1)
    change[again] += 1
    change[again + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def measure_text(data: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text in UTF-8."""
    words = np.fromiter(map(hash, map(re.Match.group, WORD.finditer(data))), np.int64)
    lines = [line for line in data.split(b"\n") if line.strip(BLANKS)]
    chars = len(data) - count(data, CONTINUED) - count(data, BLANKS)
    return (len(words), chars, count(data, SYMBOLS), len(lines), len(lines) - len(set(lines)), repeated(words),
            int(np.count_nonzero(words[1:] == words[:-1])), count(data, LETTERS), count(data, CAPITALS))


def measure(text: pa.Array) -> pa.Array:
    data, at = utf8(text)
    found = [measure_text(data[a:b].tobytes()) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    columns = zip(*found) if found else [[]] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))


def ledger(docs: DataFrame, keep: list[str] = ["doc_id"]) -> DataFrame:
    """The columns ``keep``, every measurement of ``MEASURES`` and ``failed``, for every row with a ``text``.

    Bit i of ``failed`` is set if the text fails the i-th rule. A null text has no words; it measures 0 throughout
    and fails ``few_words`` alone. Equal rows give equal rows. An empty table gives an empty ledger.
    """
    measured_text = F.arrow_udf(measure, ", ".join(f"{name} long" for name in MEASURES))
    measured = docs.select(*keep, measured_text("text").alias("_measured")).select(*keep, "_measured.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row stays under a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def effects(rows: DataFrame, policy: str, by: list[str] = []) -> DataFrame:
    """What each rule of a policy does, as (*by, rule, texts, removed, failing, removed_alone).

    ``texts`` and ``removed`` count all texts of the group and those that the policy removes, ``failing`` those that fail
    the rule, and ``removed_alone`` those that would stay without it. Only the bit patterns are counted, so
    at most ``2 ** len(RULES)`` rows a group leave each task.
    """
    patterns = rows.groupBy(*by, F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("pattern")).agg(F.count(F.lit(1)).alias("texts"))
    bits = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, rule in enumerate(RULES) if rule in POLICIES[policy]])
    each = patterns.select(*by, "pattern", "texts", F.inline(bits))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("texts"))), F.lit(0))
    return each.groupBy(*by, "rule").agg(
        F.sum("texts").alias("texts"), total(F.col("pattern") != 0).alias("removed"),
        total(F.col("pattern").bitwiseAND(F.col("bit")) != 0).alias("failing"), total(F.col("pattern") == F.col("bit")).alias("removed_alone"))
