"""Secrets in texts: fixed patterns, and values after credential words judged by how hard they are to guess.

The guess cost of a value is the least total over all its segmentations into common words, dates,
repeats, keyboard walks and spans that must be tried by brute force (in powers of ten).
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "guess")
# Words that announce a credential, and a user's password inside an address.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?|private[_-]?key)["']?\s*(?:[:=]|(?P<said>\bis\b))\s*["']?([^\s"'<>]{6,})|://[^\s/:@]+:([^\s/@]{6,})@""", re.I | re.A)
HARD = 9.0  # a value that takes fewer than 10**9 guesses is a placeholder or an example

# Frequent words in passwords, the most frequent first.
WORDS = """password admin welcome letmein monkey dragon master login princess sunshine football baseball superman batman
shadow secret summer winter spring autumn hello freedom whatever trustno flower lovely love test guest user root default
changeme example sample dummy placeholder your here pass word token key value string null none true false enter insert
please private public access account server database system manager backup temp demo company office computer internet
michael jennifer jordan charlie thomas robert daniel andrew jessica ashley hunter soccer hockey killer pepper ginger
cookie banana orange purple yellow silver golden diamond money star moon blue green black white red
ing tion ment ness able ship less ful ity ous ive ers ally ence ance ies est ted ary ure
required optional string number integer boolean object array function variable missing invalid incorrect wrong expired unknown
hidden empty reset change create update delete expire provide generate return config setting option environment process
identifier character letter symbol length minimum maximum case sensitive least about after again against always another any
anyone anything because become before began begin behind being believe best better between book both bring build business
call care carry certain child city class clear close come common community complete consider continue control could country
course cover current day decide deep develop different direct does done down during each early easy education effort either
else encrypt end enough even ever every everybody everyone everything exact example expect experience explain fact family far
father feel few field figure find first follow food force forget form found friend from full game general get give good govern
great group grow hand happen happy hard have head health heart help here high history hold home hope house how human idea
important include increase inform inside interest into issue just keep kind know large last late law lead learn leave level
life light like line listen little live local long look lose made make many market matter maybe mean member might mind minute
moment month more morning most mother move much music must name nation natural near need never new next night nobody nothing
now off offer often old once one only open order other our out over own parent part party patient people perfect perhaps
person phrase place plan play point political possible power practice prepare present president pretty probably problem
produce product program protect question quick quite rather read ready real reason receive recipe remain remember report
research result right run safe said same save say school second see seem send sense serve service set several share short
should show side simple simply since single small social some someone something sometimes soon sort speak special stand start
state still stop store story strong student study success such support sure take talk teach team tell than thank that their them
then there these they thing think this those though thought through time today together tomorrow too toward tradition travel
tree trust truth try turn under understand until use using usual very view visit voice wait walk want watch water way week well
what when where which while who whole why will wish with within without woman wonder word work world worry would write year
young""".split()
RANK = {word: math.log10(i + 2) for i, word in reversed([*enumerate(WORDS)])}
LONGEST = max(map(len, WORDS))
STARTS = {word[:3] for word in WORDS}
PLAIN = str.maketrans("@4301!$57", "aaeoiisst")  # letters written as digits and signs
ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
NEXT = {a + b for row in ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:0?[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def guess_cost(value: str) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` takes."""
    low = value.lower()
    plain = low.translate(PLAIN)
    size = len(value)
    single = [1.0 if c.isdigit() else 1.4 if c.islower() else 1.7 for c in value]
    best = [0.0] + [math.inf] * size

    def offer(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    walk = 0
    same = dict.fromkeys((1, 2, 3, 4), 0)  # up to where each character equals the one so many before it
    for at in range(size):
        base = best[at]
        offer(at + 1, base + single[at])
        for text, extra in ((low, 0.0), (plain, 0.3)):
            if text[at:at + 3] in STARTS:
                for end in range(at + 3, min(size, at + LONGEST) + 1):
                    if (rank := RANK.get(text[at:end])) is not None:
                        offer(end, base + rank + extra + 0.3 * (value[at:end] != low[at:end]))
        if low[at].isdigit():
            if found := DATE.match(low, at):
                offer(found.end(), base + (2.0 if found.end() - at == 4 else 4.5))
        walk = max(walk, at + 1)
        while walk < size and low[walk - 1] + low[walk] in NEXT:
            walk += 1
        if walk - at >= 3:
            offer(walk, base + 1.5 + math.log10(walk - at))
        for unit, end in same.items():
            end = max(end, at + unit)
            while end < size and low[end] == low[end - unit]:
                end += 1
            same[unit] = end
            if (times := (end - at) // unit) > 1:
                offer(at + times * unit, base + sum(single[at:at + unit]) + math.log10(times))
    return best[size]


def find_secrets(text: str) -> list[tuple[int, int, int, float | None]]:
    """Spans as (start, kind, end, guess cost), ordered; ``kind`` is a position in ``KINDS``."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), guess_cost(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), None) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), None) for m in HEX.finditer(text)]
    if "=" in text or ":" in text or " is " in text:
        fixed = [(a, b) for a, _, b, _ in found]
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if any(a < end and start < b for a, b in fixed):
                continue
            value = m[m.lastindex].rstrip(".,;:!?)")
            # What follows "is" is mostly prose, which has no digits inside its words.
            small, large, digit, sign = (bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", r"\d", r"[^\w\s]"))
            prose = m["said"] and not (digit and (small or large) or small and large and sign)
            if not prose and (cost := guess_cost(value)) >= HARD:
                found.append((start, 3, start + len(value), cost))
    return sorted(found, key=lambda s: s[:3])


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row; ``secrets`` is an array of (kind, start, end, cost), by start.

    Kinds: ``assign`` (a credential word and its value), ``access`` (access key ids), ``hex`` (long
    hexadecimal runs), ``guess`` (other values in a credential context that take at least ``10**HARD``
    guesses). Positions count code points; ends are exclusive.
    A null or empty text has none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cost", pa.float64())]))

    def run(batches):
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "cost": c} for a, k, b, c in find_secrets(t)] if t else [] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:long,end:long,cost:double>>")


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
