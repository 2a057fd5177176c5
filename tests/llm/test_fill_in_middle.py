"""Rearranged texts against plain Python, and the cut set against a sorted list."""

import hashlib
import re

import numpy as np
import pytest

from rxmart.llm import fill_in_middle, queries
from rxmart.llm.fill_in_middle import CutSet, token_ends

SCHEMA = "doc_id long, text string, form string, cut string"
TEXTS = [None, "", "a", "word", "Two words", "ß ü 漢字 🙂x", "a <S> b", "<P>", "a < S > b", "line\nline\n", " " * 300, "x" * 70_000, "漢 " * 70_000, "word, " * 40_000, "same text here", "same text here"]


def expected(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if spm else "psm", len(prefix), len(middle), output


def test_equals_plain_python(spark, folder):
    rows = [(i, t) for i, t in enumerate(TEXTS * 4)] + [(None, "no id"), (5, "id again")]
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    found = queries.middles_to_fill(spark, folder(documents=([(i, t, "x", "y") for i, t in rows], SCHEMA))).collect()
    wanted = [(i, *expected(i, t)[:4], sha(expected(i, t)[4]), sha(t)) for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle.rearrange(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("offsets", [range(1), range(200_000), range(0, 200_000, 2), range(0, 900_000, 1000), [65_535, 65_536, 65_537, 300_000], sorted({i * i % 500_000 for i in range(90_000)})],
                         ids=["one", "runs", "bitmap", "arrays", "borders", "mixed"])
def test_select_equals_a_sorted_list(offsets):
    offsets = np.array(offsets, np.int64)
    cuts = CutSet(offsets)
    ranks = np.unique(np.linspace(1, len(offsets), 500).astype(int)).tolist()
    assert [cuts.select(k) for k in ranks] == offsets[np.array(ranks) - 1].tolist() and cuts.select(0) == 0


def test_token_ends_count_characters():
    assert token_ends(np.frombuffer("ab ü漢c".encode(), np.uint8)).tolist() == [2, 3, 4, 5, 6]
