"""The rule ledger against plain Python, on texts made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from rxmart.llm import quality_rules, queries

SCHEMA = "doc_id long, text string, failed string, n_words string"


def texts():
    choice = random.Random(4)
    plain = [" ".join(choice.choices(["alpha", "Beta", "gamma", "d", "épée", "漢字", "#tag", "a|b"], k=n)) for n in (1, 7, 8, 9, 19, 20, 21, 60, 300)]
    passage = "one two three four five six seven eight"
    return [None, "", " \n\t ", "\x0b", "a b c", *plain, f"{passage} x {passage}", f"{passage} nine {passage} nine", "same line\n" * 40 + "end\n\n",
            "LOUD WORDS " * 30, "line\nline \nline\n other\n\n\n", "$$$ %% & " * 25, " ".join(map(str, range(40_000))), "again " * 50_000, plain[7], plain[7]]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = {}
    for run in runs:
        count[run] = count.get(run, 0) + 1
    repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measurements_equal_plain_python(spark, folder):
    rows = queries.rule_verdicts(spark, folder(documents=([(i, t, "x", "y") for i, t in enumerate(texts())], SCHEMA))).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert found == {i: expected(t) for i, t in enumerate(texts())}
    assert not any(r.kept and r.base_failed for r in rows)


def test_effects_equal_removing_rules_one_by_one(spark):
    docs = spark.createDataFrame([(i, t, "even" if i % 2 else None, "y") for i, t in enumerate(texts())], SCHEMA)
    rows = quality_rules.ledger(docs.select("doc_id", "text", F.col("failed").alias("source")), ["doc_id", "source"])
    judged = [(r.source, r.failed) for r in rows.collect()]
    effects = quality_rules.effects(rows, "2", ["source"]).collect()
    assert len(effects) == 2 * len(quality_rules.RULES)
    for r in effects:
        own, bit = [failed for source, failed in judged if source == r.source], 1 << list(quality_rules.RULES).index(r.rule)
        assert (r.texts, r.removed, r.failing, r.removed_alone) == (len(own), sum(f > 0 for f in own), sum(f & bit > 0 for f in own), sum(f == bit for f in own))


def test_an_older_policy_ignores_later_rules(spark):
    rows = quality_rules.ledger(spark.createDataFrame([(1, "LOUD " + " ".join(f"WORD{i}" for i in range(40)))], "doc_id long, text string"))
    assert rows.select(quality_rules.passes("1"), quality_rules.passes("2")).first() == (True, False)


def test_empty_table(spark):
    rows = quality_rules.ledger(spark.createDataFrame([], "doc_id long, text string"))
    assert rows.count() == 0 and quality_rules.effects(rows, "2").count() == 0
