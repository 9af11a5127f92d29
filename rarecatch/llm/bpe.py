"""Byte-level BPE encoding and decoding with an existing vocabulary file.

A text is cut into words by the vocabulary's split pattern.  Each word is
merged in a contiguous array of its parts with, for each boundary between two
parts, the rank of joining them: the smallest rank is looked up, its boundary
deleted, and the neighbouring ranks refreshed, until no adjacent parts can be
joined.  Words are short, so scanning beats a heap.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that goes with this kind of vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_WORDS = 400_000  # words whose ids a worker remembers; it forgets all when full
ROWS_AT_ONCE = 256
_NO_RANK = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, as letter to byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts with the merges of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in content["model"]["vocab"]}
        ids = {raw[token]: i for token, i in content["model"]["vocab"].items()}
        pairs = [tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ")) for pair in content["model"]["merges"]]
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.joined = [ids[raw[a] + raw[b]] for a, b in pairs]
        self.ranks = {ids[raw[a]] << 32 | ids[raw[b]]: rank for rank, (a, b) in enumerate(pairs)}
        self.added = {x["content"]: x["id"] for x in content.get("added_tokens", [])}
        bytes_of = {i: token for token, i in ids.items()} | {i: token.encode() for token, i in self.added.items()}
        self.bytes_of = pa.array([bytes_of.get(i, b"") for i in range(max(bytes_of) + 2)], pa.large_binary())  # the last is empty
        longest_first = sorted(self.added, key=len, reverse=True)
        self._cut = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None
        self._words = regex.compile(SPLIT).findall
        self._known: dict[str, tuple[int, ...]] = {}

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Ids of one word."""
        rank_of = self.ranks.get
        parts = [self.byte_ids[b] for b in word]
        ranks = [rank_of(a << 32 | b, _NO_RANK) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) < _NO_RANK:
            i = ranks.index(least)
            parts[i] = self.joined[least]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] << 32 | parts[i + 1], _NO_RANK)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 32 | parts[i], _NO_RANK)
        return tuple(parts)

    def _encode_plain(self, text: str) -> list[int]:
        words = self._words(text)
        known = self._known
        missing = set(words).difference(known)
        if len(known) + len(missing) > KNOWN_WORDS:
            known.clear()
            missing = set(words)
        for word in missing:
            known[word] = self.merge(word.encode())
        return list(chain.from_iterable(map(known.__getitem__, words)))

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the vocabulary's added tokens are recognised inside it."""
        if self._cut is None or not self._cut.search(text):
            return self._encode_plain(text)
        ids: list[int] = []
        for i, part in enumerate(self._cut.split(text)):
            ids += [self.added[part]] if i % 2 else self._encode_plain(part)
        return ids

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of ``ids[bounds[i]:bounds[i + 1]]``.

        Unknown ids are left out, broken UTF-8 is replaced.
        """
        nothing = len(self.bytes_of) - 1
        tokens = self.bytes_of.take(pa.array(np.where((ids < 0) | (ids > nothing), nothing, ids)))
        ends = np.frombuffer(tokens.buffers()[1], np.int64)[bounds]
        data = memoryview(tokens.buffers()[2] or b"")
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=2)
def _codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encode(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids)`` for every row, from its whole text; a null text has no ids.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can open.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for part in parts:
            for first in range(0, part.num_rows, ROWS_AT_ONCE):
                rows = part.slice(first, ROWS_AT_ONCE)
                ids = [np.array(codec.encode(text or ""), np.int32) for text in rows.column(1).to_pylist()]
                bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))], [id_column, "ids"])

    return documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(batches, f"`{id_column}` long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``(id, ids, text)`` for every row of ids; null ids give an empty text."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for part in parts:
            for first in range(0, part.num_rows, ROWS_AT_ONCE):
                rows = part.slice(first, ROWS_AT_ONCE)
                lists = pc.fill_null(rows.column(1), [])
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
                texts = codec.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string())], [id_column, "ids", "text"])

    return encoded.select(F.col(id_column).cast("long"), F.col(ids_column).alias("ids")).mapInArrow(batches, f"`{id_column}` long, ids array<int>, text string")
