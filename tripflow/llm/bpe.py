"""Byte-pair encoding of whole texts with a public tokenizer file, and decoding."""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.memory import Memory

#: Stretches of text that a Python worker remembers the tokens of, and the longest of them.
REMEMBERED, LONGEST = 120_000, 32

#: Bytes of a piece up to which looking through all its pairs for the next merge is faster than a queue of them.
SHORT = 48

#: How the tokenizer splits text: contractions, runs of letters, single numerals, runs of anything else.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Encoder:
    """Merges symbols by rank; a long piece keeps its pairs in a priority queue over a doubly linked list."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ", 1)) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {self.ids[a] << 32 | self.ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.inner = [self.ids[x] for x in byte_letters()]
        self.last = [self.ids[x + self.end] for x in byte_letters()]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | added).items()}
        self.added = {content: np.uint32(i).tobytes() for content, i in added.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.chunks = Memory(self.encode_chunk, REMEMBERED, LONGEST)
        self.pieces = Memory(lambda piece: struct.pack(f"<{len(ids := self.merge(piece))}I", *ids), REMEMBERED // 4, LONGEST)

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece: apply the lowest-ranked merge, leftmost first, until none is left."""
        letters = piece.encode()
        symbols = [self.inner[x] for x in letters]
        symbols[-1] = self.last[letters[-1]]
        if len(symbols) <= SHORT:
            return self.merge_short(symbols)
        count, rank_of = len(symbols), self.ranks.get
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        # An entry holds the rank above the position of the left symbol, so equal ranks merge from the left.
        queue = [rank << 32 | i for i in range(count - 1)
                 if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= count or symbols[i] < 0 or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = self.merged[rank], -1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if (rank := rank_of(symbols[i] << 32 | symbols[k])) is not None:
                    heapq.heappush(queue, rank << 32 | i)
            if (h := before[i]) >= 0 and (rank := rank_of(symbols[h] << 32 | symbols[i])) is not None:
                heapq.heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def merge_short(self, symbols: list[int]) -> list[int]:
        """The same merges for few symbols, whose pairs are looked through each time."""
        rank_of, none = self.ranks.get, len(self.merged)
        ranks = [rank_of(a << 32 | b, none) for a, b in pairwise(symbols)]
        while ranks and (rank := min(ranks)) < none:
            i = ranks.index(rank)
            symbols[i] = whole = self.merged[rank]
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(symbols[i - 1] << 32 | whole, none)
            if i < len(ranks):
                ranks[i] = rank_of(whole << 32 | symbols[i + 1], none)
        return symbols

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        if self.marks and "<" in text and (parts := self.marks.split(text))[1:]:
            return b"".join(self.added[p] if p in self.added else self.encode_plain(p) for p in parts)
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, _chunks(text)))

    def encode_chunk(self, chunk: str) -> bytes:
        """Token ids of a stretch without white space."""
        # Lower case goes character by character, so a final sigma stays an ordinary one.
        folded = unicodedata.normalize("NFC", chunk)
        folded = folded.lower() if "Σ" not in folded else "".join(c.lower() for c in folded)
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(folded)))

    def decode(self, ids: bytes) -> str:
        """The vocabulary's strings for the ids, with blanks between."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


#: Python's white space includes these four separators; the tokenizer's does not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _chunks(text: str) -> list[str]:
    """Stretches without white space; no token spans two."""
    return regex.split(r"\s+", text) if _SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _encoded(batches: Iterator[pa.RecordBatch], name: str, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(SparkFiles.get(name))
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            ids = [encoder.encode(text or "") for text in part.column(part.num_columns - 1).to_pylist()]
            columns = [pa.array([len(x) // 4 for x in ids], pa.int64()),
                       pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                       pa.array([hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in ids])]
            names = ["n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in ids], pa.list_(pa.int32())))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(part.columns[:-1] + columns, part.schema.names[:-1] + names)


def encode_documents(documents: DataFrame, vocabulary: str | None = None, text: str = "text",
                     carry: tuple[str, ...] = ("doc_id",), with_ids: bool = True) -> DataFrame:
    """Encode every whole text with a byte-level BPE vocabulary and decode it again.

    ``vocabulary`` is a tokenizers JSON file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``; Spark ships it to
    the executors.  Returns the ``carry`` columns, one row per input row, with ``n_tokens``, the SHA-256 of the ids (as
    little-endian 32-bit integers) and of the decoded text, and, with ``with_ids``, ``token_ids``.  A null text counts
    as empty and has no tokens.  Strings of special tokens in a text become those tokens.  Other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark = documents.sparkSession
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)
    fields = [documents.schema[c] for c in carry] + [
        T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType())]
    if with_ids:
        fields.append(T.StructField("token_ids", T.ArrayType(T.IntegerType())))
    source = documents.select(*[F.col(c) for c in carry], F.col(text).cast("string").alias("encoded text"))
    return source.mapInArrow(lambda batches: _encoded(batches, name, with_ids), T.StructType(fields))
