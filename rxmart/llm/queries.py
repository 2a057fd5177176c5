"""The operators applied to whole tables: functions of ``(spark, root)``, ``root`` being the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.llm import (contamination, fill_in_middle, html_text, language, mixing, near_text, near_vectors, quality_rules, secret_scan, sharding,
                        token_store, warc, whitening)
from rxmart.llm.columns import read_table, stored


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, from the files that hold them."""
    return token_store.encode_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a hash of doc_id, is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = language.train(docs.where(~held_out))
    return language.predict(docs.select("doc_id", "text"), trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Record type, size and digest of every page, from the archives that hold them."""
    return warc.archive_pages(read_table(spark, root, "pages"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents moved from one shard per source to eight shards of nearly equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    keyed = docs.withColumns({"size": size, "text_crc32": F.crc32(F.coalesce("text", F.lit("")))})
    placed = sharding.reshard(keyed, "source", 8, F.col("size"), ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when its sources are mixed by the weights 1, 2, 3, repeating."""
    return mixing.mix_counts(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that every document contains, with at most one edit in twenty characters."""
    found = contamination.matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", (F.size("matches") > 0).alias("contaminated"), F.col("matches.item_id").alias("item_ids"), F.array_min("matches.errors").alias("least_errors"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    found = secret_scan.scan(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(secret_scan.joined(fixed), 256).alias("base_sha256"),
                        secret_scan.joined(F.col("secrets")).alias("spans"), F.array_min("secrets.cost").alias("least_guess_cost"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, without its site's template."""
    return html_text.extract(read_table(spark, root, "pages"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_text.near_duplicates(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    return near_vectors.near_duplicates(read_table(spark, root, "embeddings"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading whitened components of every embedding, one row each, and how well they are whitened.

    Entries count in steps of 1/1024, which makes sums and deviations exact. Vectors that are null or hold an entry
    that is null, not finite or beyond 2**43 are left out. A deviation that does not fit a long is null.
    """
    usable = F.coalesce(F.forall("embedding", lambda c: F.abs(c.cast("double")) < 2.0 ** 43), F.lit(False))
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100000)
    rows = read_table(spark, root, "embeddings").where(usable).select("vec_id", steps.alias("x"))
    fitted = whitening.fit(rows.select(F.col("x").cast("array<double>")))
    deviation = explained = count = F.lit(None)
    for size, own in fitted.items():
        n, same = own.moments.n, F.size("x") == size
        sums = F.array(*[F.lit(int(s)) for s in own.moments.sums])
        apart = F.zip_with("x", sums, lambda x, s: n * x - s)
        total = F.aggregate(apart, F.lit(0).cast("long"), lambda t, v: F.try_add(t, F.try_multiply(v, v)))
        deviation = F.when(same, total).otherwise(deviation)
        explained = F.when(same, F.array(*map(F.lit, own.explained.tolist()))).otherwise(explained)
        count = F.when(same, F.lit(n)).otherwise(count)
    columns = {"n": count.cast("long"), "deviation": deviation.cast("long"), "explained": explained.cast("array<double>")}
    white = stored(whitening.whiten(rows, "x", fitted).withColumns(columns).drop("x"), "whitened-vectors")
    error = whitening.identity_error(white.select("white"))
    parts = white.select("vec_id", "n", "deviation", "explained", F.posexplode("white").alias("i", "whitened"))
    return parts.select("vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "whitened",
                        F.get("explained", F.col("i")).alias("explained"), F.lit(error).alias("identity_error"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and quality verdict of every document, by the newest policy and by its first version alone."""
    rows = quality_rules.ledger(read_table(spark, root, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality_rules.passes("1")).alias("base_failed"), quality_rules.passes("2").alias("kept"), "failed")


def middles_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Cuts and form of every document rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    found = fill_in_middle.rearrange(read_table(spark, root, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
