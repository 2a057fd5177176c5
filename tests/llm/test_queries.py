"""The whole-table queries against plain Python versions, on tables made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rxmart.llm import contamination, html_text, mixing, queries, secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"
WORDS = ["the", "and", "thing", "with", "token", "épée", "漢字", "of"]


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def root(folder):
    texts = [None, "", " \n\t ", "one", "a <|endoftext|> b", "same text here", "same text here", "12 !", *(sentence(i, 20 + i) for i in range(40)), sentence(99, 30_000)]
    rows = [(i, t, "en" if i % 5 else None, ["a", "b", None][i % 3], None, "x", "y") for i, t in enumerate(texts)]
    return folder(documents=(rows, SCHEMA), benchmark=([(1, sentence(7, 27)), (2, None)], "item_id long, text string"))


def texts_of(spark, root):
    return {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def test_tokens_equal_the_library(spark, root):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, expected = 0, []
    for i, r in sorted(texts_of(spark, root).items()):
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.document_tokens(spark, root).collect())) == expected


def test_shards_hold_every_document_once(spark, root):
    rows, texts = queries.document_shards(spark, root).collect(), texts_of(spark, root)
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len((t.text or "").encode()) + 1, zlib.crc32((t.text or "").encode())) for i, t in texts.items()}
    assert {r.law for r in rows} == {"bytes"} and len(rows) == len(texts)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_languages_mark_the_held_out_quarter(spark, root):
    rows = queries.document_languages(spark, root).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {0, 1, 2, 7}


def test_secrets_equal_plain_patterns(spark, folder):
    texts = [None, "", "Token = 'abcdefghijkl' AKIA" + "B" * 14, "é 0123456789abcdef0 password:aaaaaaaaaaaaa", "token=" + "A" * 300_000]
    rows = queries.document_secrets(spark, folder(documents=([(i, t, None, None, None, "x", "y") for i, t in enumerate(texts)], SCHEMA))).collect()
    for r in rows:
        text, spans = texts[r.doc_id] or "", []
        spans += [(m.start(), 0, m.end()) for m in re.finditer(secret_scan.ASSIGN.pattern, text, re.I | re.A) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == i for _, k, _ in spans) for i in range(3)]


def test_leaks_report_the_nearest_copy(spark, root):
    assert [r.item_ids for r in queries.benchmark_leaks(spark, root).collect() if r.contaminated] == [[1]]
    item = sentence(3, 40)
    docs = spark.createDataFrame([(1, f"{item[:30]}zz{item[33:]} {item}"), (2, f"{item} {item[:30]}zz{item[33:]}")], "doc_id long, text string")
    found = contamination.matches(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [[m.errors for m in r.matches] for r in found] == [[0], [0]]


def test_output_shards_hold_the_blocks_drawn(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("doc_id < 48")
    rows = mixing.packed_shards(docs, block=8, shards=5).collect()
    taken = {r.doc_id: r for r in mixing.mix_counts(docs, block=8, shards=5).collect()}
    words = {i: (r.text or "").split() for i, r in texts_of(spark, root).items() if i < 48}
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        held = collections.Counter(w for r in own for w in r.text.split())
        assert sum(held.values()) == sum(r.taken for r in taken.values() if r.source == source)
        known = collections.Counter(w for i, r in taken.items() if r.source == source for w in words[i])
        assert set(held) <= set(known) and all(n <= 3 * known[w] for w, n in held.items())
        assert all(len(r.text.split()) <= 8 for r in own) and sum(len(r.text.split()) < 8 for r in own) <= 3
        runs = {" ".join(words[i][k:k + 2]) for i, r in taken.items() if r.source == source for k in range(len(words[i]))}
        assert all(" ".join(line.split()[k:k + 2]) in runs for r in own for line in r.text.split("\n") for k in range(len(line.split()) - 1))
    for shard in range(5):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_templates_of_sites_without_titles(spark):
    for title in ("", "<title>My shop</title>"):
        page = title + "<body><div>Our shop, open daily</div><p>Text {0}<div>Part {0}</div>"
        rows = [(i, f"http://h/{i}", page.format(i)) for i in range(20)]
        found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        assert {r.page_id: r.text for r in found} == {i: f"Text {i}\nPart {i}" for i in range(20)}


def test_broken_pages_are_read_once():
    for source in ("<a " * 300_000, "<div>" * 200_000, "<b>" * 100_000 + "<p>" * 100_000, "<" + "a" * 1_000_000, "<script " * 100_000):
        page = html_text.Page(source)
        assert page.text() == "" and len(page.subtrees()) <= 200_000


def test_every_stage_of_the_pipeline(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    empty = docs.where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0, name
        out = stage(spark, docs, root)
        assert set(docs.columns) <= set(out.columns) and out.count() > 0, name
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, root)
    assert docs.count() - kept.count() == 1
    assert corpus_pipeline.drop_near_duplicates(spark, docs, root).where("text = 'same text here'").count() == 1
