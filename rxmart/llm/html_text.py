"""Main text of web pages, without what a site repeats on its pages.

The subtrees of all block elements are hashed and counted per host. A subtree that stands on many
different pages of a host is part of the site's template and is deleted. Elements whose
tag, role or class says that they are no content go too, also where they differ from page to page.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.columns import stored

MIN_PAGES = 5
MIN_SHARE = 0.3
DEPTH = 512  # elements inside each other; browsers don't nest deeper either
PARTS = 16  # over which the pages of a host are dealt

ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*'|["'])*+"""
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|iframe|noscript|template|svg)\b({ATTRIBUTES})>(.*?)(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S | re.I)
HINT = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th tr tbody thead tfoot".split())
# An element that ends when one of these begins beside it.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEPS = frozenset("ul ol dl table".split())
NO_CONTENT = frozenset("nav footer aside form button select menu dialog object canvas head search".split())
# Class names, ids and roles of what surrounds an article.
NO_CONTENT_HINTS = frozenset("""ad ads advert advertisement advertising adverts sponsor sponsored promo promotion banner comment comments disqus
reply replies cookie cookies consent gdpr notice notification alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination
pager share sharing social related recommended newsletter subscribe subscription signup login search complementary contentinfo widget footer toolbar""".split())
# What such a name can have besides: site-footer, comment-list.
BESIDE = frozenset("site global box bar list links wrapper container area form icons buttons posts articles items".split())


@lru_cache(1 << 16)
def meaning(name: str) -> str:
    """``header`` or ``extra`` if a class name, id or role as a whole says so, else nothing: ``has-sidebar`` is no sidebar."""
    parts = set(re.split(r"[\s_-]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())) - BESIDE
    return "header" if parts == {"header"} else "extra" if parts and parts <= NO_CONTENT_HINTS else ""


class Page:
    """The elements of a page and its runs of text, in order."""

    def __init__(self, source: str):
        self.source, self.title = source, ""
        self.tags, self.hints, self.parents, self.starts, self.ends = ["#page"], [frozenset()], [0], [0], [len(source)]
        self.runs: list[tuple[int, str | None]] = []  # (element, text); None: a block begins or ends
        self.open = Counter()  # elements not yet closed, by tag
        stack, last = [0], 0
        for m in TOKEN.finditer(source):
            if m.start() > last:
                self.runs.append((stack[-1], source[last:m.start()]))
            last = m.end()
            if m[1]:
                if m[1].lower() == "title" and not self.title:
                    self.title = " ".join(m[3].split())
                continue
            if not m[5]:
                continue
            tag = m[5].lower()
            if tag in BLOCK:
                self.runs.append((stack[-1], None))
            elif tag == "br":
                self.runs.append((stack[-1], " "))
            if m[4]:
                found = next((i for i in range(len(stack) - 1, 0, -1) if self.tags[stack[i]] == tag), 0) if self.open[tag] else 0
                if found and (tag in BLOCK or not any(self.tags[e] in BLOCK for e in stack[found:])):
                    self._close(stack, found, m.end())
                continue
            if tag in BLOCK and tag != "hr":
                ends = CLOSES.get(tag, ()) if tag in CLOSES else {"p"}
                for i in range(len(stack) - 1, 0, -1) if any(self.open[t] for t in ("p", *ends)) else ():
                    if (own := self.tags[stack[i]]) in ends or own == "p":
                        self._close(stack, i, m.start())
                        break
                    if own in BLOCK and (own in KEEPS or own not in PROSE):
                        break
            if tag in VOID or len(stack) > DEPTH or m[6].endswith("/") and tag not in BLOCK:
                continue
            names = []
            for kind, *values in HINT.findall(m[6]) if m[6] else ():
                # Ids of headings and of an article's sections name their subject.
                if kind.lower() != "id" or not (re.fullmatch("h[1-6]", tag) or tag == "section" and any(self.tags[e] in ("article", "main") for e in stack)):
                    names += "".join(values).split()
            self.tags.append(tag)
            self.open[tag] += 1
            self.hints.append(frozenset(map(meaning, names)))
            self.parents.append(stack[-1])
            self.starts.append(m.start())
            self.ends.append(len(source))
            stack.append(len(self.tags) - 1)
        if last < len(source):
            self.runs.append((stack[-1], source[last:]))

    def _close(self, stack: list[int], at: int, end: int) -> None:
        for element in stack[at:]:
            self.ends[element] = end
            self.open[self.tags[element]] -= 1
        del stack[at:]

    def subtrees(self) -> dict[int, int]:
        """Hashes of the elements that a template can be made of: blocks, but no prose inside an article.

        An element's hash is made of the hashes of those in it and the source between them, so every character is
        read once. White space counts as one blank.
        """
        inside = self.within(("article", "main"))
        hashes, children = [b""] * len(self.tags), [[] for _ in self.tags]
        for i in range(len(self.tags) - 1, 0, -1):
            at, own = self.starts[i], hashlib.blake2b(digest_size=8)
            for child in reversed(children[i]):
                own.update(" ".join(self.source[at:self.starts[child]].split()).encode(errors="replace") + b"\0" + hashes[child])
                at = self.ends[child]
            own.update(" ".join(self.source[at:self.ends[i]].split()).encode(errors="replace"))
            hashes[i] = own.digest()
            children[self.parents[i]].append(i)
        return {i: int.from_bytes(hashes[i], "little", signed=True) for i, tag in enumerate(self.tags)
                if tag in BLOCK and tag not in ("html", "body", "article", "main") and not (inside[i] and tag in PROSE)}

    def content(self) -> str:
        """All text of the page but its title."""
        return " ".join(" ".join(run for _, run in self.runs if run).split())

    def within(self, tags: tuple[str, ...]) -> list[bool]:
        """Whether each element is or lies in one with such a tag."""
        out = []
        for tag, parent in zip(self.tags, self.parents):
            out.append(tag in tags or bool(out) and out[parent])
        return out

    def around(self, elements: list[int]) -> set[int]:
        """The elements and all that contain them."""
        found = {0}
        for element in elements:
            while element not in found:
                found.add(element)
                element = self.parents[element]
        return found

    def gone(self, template: frozenset[int], spared: set[int]) -> list[bool]:
        """Whether each element is deleted; names delete none of ``spared``."""
        article, hashes = self.within(("article",)), self.subtrees() if template else {}
        out: list[bool] = []
        for i, (tag, hints, parent) in enumerate(zip(self.tags, self.hints, self.parents)):
            named = i not in spared and tag not in ("html", "body") and ("extra" in hints or "header" in hints and tag in BLOCK and not article[i])
            out.append(bool(out) and out[parent] or tag in NO_CONTENT or named or tag == "header" and not article[i] or hashes.get(i) in template)
        return out

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """The page's blocks of content, a line each."""
        article = self.within(("article",))
        mains = [i for i, tag in enumerate(self.tags) if tag == "main"]
        gone = self.gone(template, self.around(mains))
        longest = max((i for i, tag in enumerate(self.tags) if tag == "article"), key=lambda i: self.ends[i] - self.starts[i], default=0)
        if longest and gone[longest]:
            # The page's article, unless more text stands beside it: then it is a comment or a teaser.
            length = lambda chosen: sum(len(run.strip()) for element, run in self.runs if run and chosen(element))
            if length(lambda e: self.starts[longest] <= self.starts[e] < self.ends[longest]) > length(lambda e: not gone[e]):
                gone = self.gone(template, self.around([*mains, longest]))
        for root in (article, self.within(("main",)), [True] * len(gone)):
            if any(r and not g for r, g in zip(root, gone)):
                break
        blocks, held = [], []
        for element, run in [*self.runs, (0, None)]:
            if run is None:
                if held and (line := " ".join("".join(held).split())):
                    blocks.append(line)
                held = []
            elif root[element] and not gone[element]:
                held.append(entities.unescape(run) if "&" in run else run)
        return "\n".join(blocks)


def digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def host_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(host, template): hashes of the subtrees that recur on a host's pages.

    Pages are told apart by title, so copies of one article don't make its parts a template. Where all pages of a host
    have the same title or none, they are told apart by their text. A subtree recurs if it stands on at
    least ``min_pages`` and the share ``min_share`` of the host's different pages. A host has at most (blocks on a
    page) / ``min_share`` of them.
    """

    def hashed(batches):
        for batch in batches:
            hosts, titles, texts, found = [], [], [], []
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = Page(source or "")
                hosts.append(host)
                titles.append(digest(page.title))
                texts.append(digest(page.content()))
                found.append([0, *set(page.subtrees().values())])  # 0: the page itself
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(titles, pa.int64()), pa.array(texts, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                             names=["host", "title", "content", "subtrees"])

    parsed = pages.select("host", "html").where(F.col("host").isNotNull()).mapInArrow(hashed, "host string, title long, content long, subtrees array<long>")
    rows = stored(parsed, "page-subtrees")
    alike = rows.groupBy("host").agg((F.min("title") == F.max("title")).alias("alike"))
    named = rows.join(alike, "host").withColumn("page", F.when(F.col("alike"), F.col("content")).otherwise(F.col("title")))
    counts = named.select("host", "page", F.explode("subtrees").alias("subtree")).distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
    many = stored(counts.where(F.col("n") >= min_pages), "recurring-subtrees")
    whole = many.where(F.col("subtree") == 0).select("host", F.col("n").alias("pages"))
    return many.where(F.col("subtree") != 0).join(whole, "host").where(F.col("n") >= min_share * F.col("pages")).groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row with ``page_id``, ``url`` and ``html``.

    Character references are decoded, white space inside a block becomes one blank, blocks are joined
    by line ends. A null or empty page has an empty text; a page without a host has no template.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    known = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))

    def run(batches):
        for batch in batches:
            texts = [Page(source).text(frozenset(template or ())) if source else "" for source, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    # Stored, the templates' size is known, and Spark sends them to all tasks if it is small. Else a host's pages spread over parts.
    templates = stored(host_templates(known), "templates").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    parted = known.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).cast("int"))
    joined = parted.join(templates, ["host", "part"], "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(run, "page_id long, url string, text string, n_chars long")
