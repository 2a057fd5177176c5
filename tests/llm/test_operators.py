"""Each operator against a brute-force version, a round trip or held-out accuracy, on rows made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rxmart.llm import contamination, html_text, language, mixing, near_text, near_vectors, secret_scan, sharding, token_store, warc

DOC = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string, target string"


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(None if i == 7 else i, t, "en", sources[i % len(sources)], None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


ODD = [None, "", "  \n\t ", "one", "Two words", "ß ü 漢字   x", "same text here", "same text here", "."]


@pytest.fixture(scope="module")
def mixed(spark):
    base = [words(i, 60) for i in range(12)]
    near = [f"{t} tail" for t in base[:6]] + [t.upper() for t in base[6:8]]
    return documents(spark, [*ODD, *base, *near, words(99, 20_000)])


def test_near_duplicates_equal_brute_force(spark, mixed):
    rows = mixed.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        w = (r.text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root = [root[j] if x == root[i] else x for x in root]
    expected = sorted((str(r.doc_id), len(s), str(min((q.doc_id for q, k in zip(rows, root) if k == root[i] and q.doc_id is not None), default=None)))
                      for i, (r, s) in enumerate(zip(rows, sets)))
    found = near_text.near_duplicates(mixed).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected


def test_near_copies_heavier_than_a_node_stay_together(spark, monkeypatch):
    monkeypatch.setattr(near_text, "NODE_SHINGLES", 1000)
    texts = [f"{words(i, 400)} {end}" for i in range(24) for end in ("one", "two", "three")]
    found = near_text.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id // 3 * 3 for r in found)


def test_lone_pair_in_a_family_with_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(near_text, "NODE_SHINGLES", 2000)
    passage = words(0, 300)
    texts = [f"{passage} {words(i, 60)}" for i in range(1, 40)]  # 0.7 alike
    texts.append(f"{texts[20]} {words(50, 40)}")
    found = near_text.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 20 if i == 39 else i for i in range(40)}


def test_one_document_of_each_group_stays_without_usable_ids(spark):
    a, b, c, d = (words(i, 40) for i in range(4))
    rows = [(None, a), (None, b), (None, f"{b} tail"), (7, c), (7, d), (7, d), (None, None), (None, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    texts = [(r.text or "").removesuffix(" tail") for r in kept]
    assert sorted(texts) == sorted(["", "", a, b, c, d])


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert near_text.near_duplicates(docs).count() == 0
    assert mixing.mix_counts(docs).count() == 0
    assert sharding.reshard(docs, "source", 8, F.lit(1), ["doc_id"]).count() == 0
    assert language.predict(docs, language.train(docs)).count() == 0
    assert secret_scan.scan(docs).count() == 0


def test_mix_meets_targets_and_keeps_columns(spark, mixed):
    found = mixing.mix_counts(mixed, block=8).collect()
    assert len(found) == mixed.count() and all(r.taken <= 3 * r.size for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    out = mixing.mixed_documents(mixed, block=8)
    assert out.columns == mixed.columns
    assert sum(len(r.text.split()) for r in out.collect()) == pytest.approx(sum(r.taken for r in found), abs=2)
    assert mixing.permute(np.arange(1000), 1000, 5).tolist() != list(range(1000)) and sorted(mixing.permute(np.arange(1000), 1000, 5)) == list(range(1000))


def test_shards_are_even_and_gapless(spark):
    docs = documents(spark, [words(i, 10 + i % 7) for i in range(400)], ("a", "a", "b", None))
    rows = sharding.reshard(docs, "source", 8, F.octet_length("text"), ["doc_id"]).collect()
    sizes = [sum(len(r.text) for r in rows if r.shard == s) for s in range(8)]
    assert len(rows) == 400 and max(sizes) - min(sizes) <= 90
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.cheapest_flow([10, 2], [6, 6], [[0, 1], [1, 0]]) == [[6, 4], [0, 2]]


def test_token_files_round_trip(spark, mixed):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    expected = sorted(zlib.crc32(np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for r in mixed.collect())
    assert sorted(r.ids_crc32 for r in token_store.encode_documents(mixed, path).collect()) == expected
    ids = np.random.default_rng(1).integers(0, 1 << 20, 3000).astype(np.uint32)
    levels = token_store.pack(ids)
    head = np.array([1, len(ids), len(levels) // 4], "<i8").tobytes() + np.zeros(1, "<i8").tobytes() + b"\1" + np.array([len(ids)], "<i8").tobytes()
    held = token_store.TokenFile(token_store.MAGIC + head + b"".join(levels))
    assert held.tokens().tolist() == ids.tolist() and [held.token(i) for i in range(0, 3000, 37)] == ids[::37].tolist()


def test_languages_on_held_out_texts(spark):
    rng = random.Random(2)
    kinds = {"aa": ["the", "and", "thing", "with"], "bb": ["der", "und", "nicht", "schon"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=12)), k) for i, k in enumerate(["aa", "bb"] * 60)] + [(200, None, "aa"), (201, "12 !", "aa"), (202, "the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.predict(docs, language.train(docs.where("doc_id < 80"))).collect()}
    assert all(found[i].lang_pred == rows[i][2] for i in range(80, 120))
    assert found[200].lang_pred == found[201].lang_pred == "und" and found[202].lang_pred == "aa"


def test_languages_of_few_long_texts_are_learned(spark):
    rows = [(3 * k + i, words(k, 50).translate(str.maketrans("abcdefgh", "".join(random.Random(k).sample("abcdefghijklmnopqrstuvwxyz", 8)))) * 400, f"l{k}") for k in range(6) for i in range(3)]
    rows += [(100 + i, "short text", "l0") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.train(docs, 50_000).languages == [f"l{k}" for k in range(6)]
    sampled = language.sample(docs, 50_000).groupBy("lang").agg(F.sum(F.length("text")).alias("n"), F.sum((F.col("text") == "short text").cast("int")).alias("short")).collect()
    assert all(20_000 < r.n < 100_000 for r in sampled) and sum(r.short for r in sampled) == 50


def test_language_samples_are_cut_and_counted_in_one_python_step(spark):
    docs = spark.createDataFrame([(1, "aé\U0001f600b" * 1500, "x"), (2, "short", "x"), (3, "all of it", "y")], "doc_id long, text string, lang string")
    plan = language.gram_counts(language.sample(docs, 5_000))._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("MapInArrow") == 1
    found = {r.text for r in language.sample(docs, 5_000).collect()}
    assert {"short", "all of it"} < found and found <= {"short", "all of it", "aé\U0001f600b" * 500}


def test_benchmark_items_with_edits(spark):
    item = words(5, 30)
    edited = item[:40] + "x" + item[40:90] + item[92:]
    docs = documents(spark, [None, "", f"before, {item.upper()}! after", f"a {edited} b", item[:70], words(6, 30)])
    bench = spark.createDataFrame([(1, item), (2, None), (3, "  ")], "item_id long, text string")
    found = {r.doc_id: [tuple(m) for m in r.matches] for r in contamination.matches(docs, bench).collect()}
    assert found == {0: [], 1: [], 2: [(1, 0)], 3: [(1, 3)], 4: [], 5: []}


def test_benchmark_item_cut_off_at_the_start_of_a_text(spark):
    item = words(5, 30)
    docs = documents(spark, [item.split(" ", 1)[1], item.split(" ", 3)[3]])
    found = contamination.matches(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: [tuple(m) for m in r.matches] for r in found} == {0: [(1, 5)], 1: []}


def test_secrets_in_made_up_texts():
    find = lambda t: [(secret_scan.KINDS[k], t[a:b]) for a, k, b, _ in secret_scan.find_secrets(t)]
    assert find("Token = 'abcdefghijkl'") == [("assign", "Token = 'abcdefghijkl")]
    assert find("token: short") == [] and find("AKIA" + "A" * 13) == [] and find("AKIA" + "A" * 14) == [("access", "AKIA" + "A" * 14)]
    assert find("0123456789abcdef") == [("hex", "0123456789abcdef")]
    assert find("pwd: x9$Kq!v2Lp#") == [("guess", "x9$Kq!v2Lp#")] and find("pwd: Password1!") == []
    # All values are made up for the test.
    for text, value in {"pwd: x7k2m9q4w8": "x7k2m9q4w8", "passphrase = qzvkxwpjtmrb": "qzvkxwpjtmrb", "ftp://me:k3v9x2m7q1@host": "k3v9x2m7q1", "the password is x7k2m9q4w8.": "x7k2m9q4w8"}.items():
        assert find(text) == [("guess", value)]
    for text in ("the secret is perseverance", "Secret: friendship", "password: required", "token: identifier", "password = changeme123"):
        assert find(text) == []
    assert secret_scan.guess_cost("password") < secret_scan.guess_cost("qwerty1987") < secret_scan.guess_cost("xkqzvwpjtm")


def test_archives_round_trip(spark):
    rows = [(1, "http://a/", "<p>x"), (2, "http://a/ b", "<p>x"), (3, None, None), (4, "u", ""), (None, "v", "é\r\n\r\n"), (2, "http://a/ b", "<p>x")]
    found = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((str(r.page_id), r.payload_bytes, r.record_type, str(r.refers_to)) for r in found) == sorted([
        ("1", 4, "revisit", "2"), ("2", 4, "response", "None"), ("2", 4, "revisit", "2"), ("3", 0, "revisit", "4"), ("4", 0, "response", "None"), ("None", 6, "response", "None")])


def test_page_text_without_template(spark):
    page = "<title>{0}</title><body><div><b>Our shop</b></div><div class='cookie-notice'>ok</div><p>Text&nbsp;of\n {0} &amp; more<div>Part {0}</div><script>x</script>"
    rows = [(i, f"http://h/{i}", page.format(i)) for i in range(8)] + [(8, None, None), (9, "http://h/9", "<article><header><h1>T</h1></header><p>a<p>b<div class=comments>c</div></article>")]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Text of 3 & more\nPart 3" and found[8] == "" and found[9] == "T\na\nb"


def test_page_text_under_names_that_hold_listed_words():
    text = lambda source: html_text.Page(source).text()
    assert text("<div class='content has-sidebar'><p>a</div><div class=sidebar>x</div><div id='site-footer'>y</div>") == "a"
    assert text("<article class='post comments-open'><h2 id='search'>a</h2><section id='related'>b</section><div class='comment-list'>x</div></article>") == "a\nb"
    assert text("<div class=widget><article class=promo>a long text</article></div><div>x</div>") == "a long text"
    assert text("<div>a long text</div><div class=comments><article class=comment>x</article></div>") == "a long text"


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    all_ = np.concatenate([base, base[:20] + 0.1 * rng.normal(size=(20, 8)), base[:5]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(all_)] + [(100, None, 0), (101, [0.0] * 8, 0), (102, [float("nan")] * 8, 1), (103, base[0].tolist(), None), (104, [1.0, None], 0)]
    result = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    found = {r.vec_id: r.n_links for r in result}
    unit = all_ / np.linalg.norm(all_, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(all_))[:, None] % 2 == np.arange(len(all_)) % 2)
    assert [found[i] for i in range(len(all_))] == (linked.sum(1) - 1).tolist() and all(found[i] == 0 for i in range(100, 105))
    reached = np.linalg.matrix_power(linked.astype(float), len(all_)) > 0
    least = dict(enumerate(reached.argmax(1).tolist())) | {i: i for i in range(100, 105)}
    assert {r.vec_id: (r.component_id, r.kept) for r in result} == {i: (c, i == c) for i, c in least.items()}


def test_vector_grid_grows_with_the_table_and_keeps_its_recall():
    rng = np.random.default_rng(2)
    rows = near_vectors.unit(rng.normal(size=(50, 16))[rng.integers(50, size=4000)] + 0.5 * rng.normal(size=(4000, 16)))
    met = {}
    for peers in (1e3, 1e7):
        first, second, count = near_vectors.fit(rows, 0.93, peers=peers)
        cells = len(first) * len(second)
        met[peers] = count / cells
        own = rng.normal(size=(300, 16))
        own -= (own * rows[:300]).sum(1, keepdims=True) * rows[:300]
        partner = 0.93 * rows[:300] + np.sqrt(1 - 0.93 ** 2) * near_vectors.unit(own)
        near = lambda x: (near_vectors.distances(x[:, :8], first), near_vectors.distances(x[:, 8:], second))
        home = [near_vectors.nearest_cells(a, b, 1)[0] for a, b in zip(*near(partner))]
        assert np.mean([h in near_vectors.nearest_cells(a, b, count) for h, a, b in zip(home, *near(rows[:300]))]) > 0.98
    assert met[1e7] < met[1e3] / 4
