"""Token ids in directly addressable files.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every id, level 1 the next
chunk of those ids that go on, and so forth; a bitmap per level says which ids go on, and a directory
of counts every 512 bits finds an id's place in the next level. Any id is read with one look-up per
level, without decoding what is stored before it.

File: ``DACIDS01``, then a header of 64-bit integers (documents, ids, levels), the documents' ids, a byte
each that is 0 for a null document id, and their end positions; then per level its length, its
chunks, its bitmap and its directory. All numbers are little-endian.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.llm.columns import dealt, open_folder, stored, write_file
from rxmart.session import scratch_path

MAGIC = b"DACIDS01"
BLOCK = 512
END_ID = 0
FILE_IDS = 4_000_000
KNOWN_WORDS = 1_000_000
JOINED_WORDS = 1000
BLANK = "\u0120"  # how byte-level vocabularies write a blank


def pack(ids: np.ndarray) -> list[bytes]:
    """The levels of a sequence of ids below 2**32."""
    out, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >= 256
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (BLOCK // 8), np.uint8)])
        ones = np.bitwise_count(bits.reshape(-1, BLOCK // 8)).sum(1, dtype=np.int64)
        directory = np.concatenate([[0], np.cumsum(ones)[:-1]]) if len(ones) else ones
        out += [np.array([len(rest)], "<i8").tobytes(), (rest & 255).astype(np.uint8).tobytes(), bits.tobytes(), directory.astype("<i8").tobytes()]
        rest = rest[more] >> 8
        if not len(rest):
            return out


class TokenFile:
    """Random access to the ids in the bytes of one file."""

    def __init__(self, raw: bytes):
        if raw[:8] != MAGIC:
            raise ValueError("not a token file")
        docs, self.size, levels = np.frombuffer(raw, "<i8", 3, 8).tolist()
        at = 32
        ids = np.frombuffer(raw, "<i8", docs, at)
        known = np.frombuffer(raw, np.uint8, docs, at + 8 * docs)
        self.doc_ids = [i if k else None for i, k in zip(ids.tolist(), known.tolist())]
        self.ends = np.frombuffer(raw, "<i8", docs, at + 9 * docs)
        at += 17 * docs
        self.levels = []
        for _ in range(levels):
            n = int(np.frombuffer(raw, "<i8", 1, at)[0])
            blocks = -(-n // BLOCK)
            chunks = np.frombuffer(raw, np.uint8, n, at + 8)
            bits = np.frombuffer(raw, np.uint8, blocks * BLOCK // 8, at + 8 + n)
            directory = np.frombuffer(raw, "<i8", blocks, at + 8 + n + len(bits))
            self.levels.append((chunks, bits, directory))
            at += 8 + n + len(bits) + 8 * blocks

    def token(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for depth, (chunks, bits, directory) in enumerate(self.levels):
            value |= int(chunks[at]) << (8 * depth)
            if not bits[at >> 3] >> (at & 7) & 1:
                break
            block = at // BLOCK
            within = bits[block * BLOCK // 8:(at >> 3) + 1].copy()
            within[-1] &= (1 << (at & 7)) - 1
            at = int(directory[block]) + int(np.bitwise_count(within).sum())
        return value

    def tokens(self) -> np.ndarray:
        """All ids."""
        values = np.zeros(self.size, np.uint32)
        where = np.arange(self.size)
        for depth, (chunks, bits, _) in enumerate(self.levels):
            values[where] |= chunks.astype(np.uint32) << np.uint32(8 * depth)
            where = where[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
        return values


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The tokenizer cuts before every single blank that stands between two other characters, and
    encodes what lies between the cuts on its own; so the ids of a text are those of its words in
    turn. A text with white space next to a blank, or with the string of an added token, is encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith(BLANK)]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.flat, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, each with a blank before it, and their number by word; -1 for one that doesn't stand alone.

        Many words go to the tokenizer as one text. Only a word's first id begins with a blank.
        """
        alone = np.fromiter((bool(w) and not w[0].isspace() for w in words), bool, len(words))
        good = [w for w, ok in zip(words, alone.tolist()) if ok]
        texts = [" " + " ".join(good[i:i + JOINED_WORDS]) for i in range(0, len(good), JOINED_WORDS)]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in encoded)])
        lengths = np.full(len(words), -1, np.int64)
        lengths[alone] = np.diff(np.append(np.flatnonzero(self.begins[ids]), len(ids)))
        return ids, lengths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        words = [[text[:cut], *text[cut + 1:].split(" ")] if (cut := text.find(" ")) >= 0 and not any(s in text for s in self.special) else [text] for text in texts]
        new: dict[str, None] = dict.fromkeys(w for row in words for w in row[1:] if w not in self.places)
        if new:
            ids, lengths = self.encode_words(list(new))
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(np.maximum(lengths, 0)) - np.maximum(lengths, 0)])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, ids])
        heads = self.tokenizer.encode_batch_fast([row[0] for row in words], add_special_tokens=False)
        out = []
        for text, row, head in zip(texts, words, heads):
            at = np.fromiter(map(self.places.__getitem__, row[1:]), np.int64, len(row) - 1)
            n = self.lengths[at]
            if len(n) and n.min() < 0:
                out.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32))
                continue
            ends = np.cumsum(n)
            total = int(ends[-1]) if len(ends) else 0
            rest = self.flat[np.repeat(self.starts[at] - ends + n, n) + np.arange(total)]
            out.append(np.concatenate([np.array(head.ids, np.uint32), rest]))
        return out


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process; tasks that follow each other in it share the words already encoded."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode ``text`` (null: empty) in ascending ``doc_id`` order, ``end_id`` after each document.

    Writes files of about ``file_ids`` ids to ``folder`` and returns their list: (part, segment, path,
    docs, ids), whose order is that of the documents. Null ids come first; rows that share an id
    follow each other by their texts' hashes. ``tokenizer`` is a file that every executor can open.
    """

    def write(batches):
        encoder, part, segment = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, rows, held = [], [], 0

        def flush():
            levels = pack(np.concatenate(ids))
            keys = np.array([r or 0 for r in rows], "<i8")
            known = np.array([r is not None for r in rows], np.uint8)
            ends = np.cumsum([len(i) for i in ids]).astype("<i8")
            head = np.array([len(rows), held, len(levels) // 4], "<i8")
            path = write_file(folder, f"tokens-{part:06d}-{segment:04d}", [MAGIC, head.tobytes(), keys.tobytes(), known.tobytes(), ends.tobytes(), *levels])
            return pa.RecordBatch.from_pydict({"part": [part], "segment": [segment], "path": [path], "docs": [len(rows)], "ids": [held]}, schema=listed)

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                for doc, found in zip(some.column(0).to_pylist(), encoder.encode([t or "" for t in some.column(1).to_pylist()])):
                    ids.append(np.append(found, np.uint32(end_id)))
                    rows.append(doc)
                    held += len(ids[-1])
                    if held >= file_ids:
                        yield flush()
                        ids, rows, held, segment = [], [], 0, segment + 1
        if rows:
            yield flush()

    listed = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("path", pa.string()), ("docs", pa.int64()), ("ids", pa.int64())])
    tied = F.xxhash64("text").alias("__tie")
    ordered = docs.select("doc_id", "text", tied).repartitionByRange("doc_id", "__tie").sortWithinPartitions("doc_id", "__tie")
    return ordered.select("doc_id", "text").mapInArrow(write, "part int, segment int, path string, docs long, ids long")


def read_tokens(files: DataFrame) -> DataFrame:
    """What the listed files hold, per document: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it. The checksum is over the ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for path, before in zip(*(batch.column(i).to_pylist() for i in range(2))):
                store, at = open_folder(path)
                with store.open_input_file(at) as f:
                    held = TokenFile(f.read())
                ids = held.tokens().astype("<u4")
                starts = np.concatenate([[0], held.ends[:-1]]).astype(np.int64)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), held.ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held.doc_ids, pa.int64()), pa.array(starts + before), pa.array(held.ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    order = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = files.select("path", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("before"))
    return dealt(placed, files.count(), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    folder = scratch_path(docs.sparkSession, "tokens")
    return read_tokens(stored(write_tokens(docs, tokenizer, folder), "token-files"))
