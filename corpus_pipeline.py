"""From raw documents to training shards: the stages in order, each a function of (spark, docs, root).

``root`` is the folder of the tables. ``run`` applies the stages to its ``documents``; each result is stored in
the session's shared folder and read again, so a stage starts from files and can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.llm import contamination, language, mixing, near_text, sharding
from rxmart.llm.columns import read_table, stored

SHARDS = 8
NOISE_BITS = 7.0  # a byte of text in a known language takes 2 to 5 bits, of random characters over 6


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set ``lang`` to the predicted language; drop texts without letters and those that are noise in every language."""
    trees = language.train(docs)
    found = language.predict(docs, trees)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("bits_per_byte") < NOISE_BITS)
    return found.where(known).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id. Texts without words all stay."""
    groups = near_text.near_duplicates(docs)
    kept = groups.groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("k")).select("k.doc_id", "k.text_hash")
    tagged = docs.withColumn("text_hash", F.xxhash64("text")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.text_hash") == F.col("k.text_hash"))
    wordless = ~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    copies = tagged.join(kept.alias("k"), same, "left_semi").withColumn("_own", F.when(wordless, F.monotonically_increasing_id()))
    return copies.dropDuplicates(["doc_id", "text_hash", "_own"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = contamination.matches(docs, read_table(spark, root, "benchmark"))
    return found.where(F.size("matches") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and thin out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def write_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Move the documents from one shard per source to ``SHARDS`` shards of equal bytes; adds ``shard`` and ``slot``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    return sharding.reshard(docs, "source", SHARDS, size, ["doc_id", "text"])


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
