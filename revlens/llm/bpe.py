"""Byte-level BPE encoding and decoding with the tokenizers library.

A rank file (one base64 token and its rank per line) holds no merge list.  Its
encoder joins any two neighbours whose bytes together are a token, lowest rank
first, so every split of a token into two tokens is one merge of the library's
model.  Texts are cut by the split pattern; the library encodes each distinct
piece once, over the printable byte alphabet.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from revlens.llm.bytelevel import CHAR_OF_BYTE
from revlens.llm.texts import slices

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Distinct pieces whose encoding a worker remembers (about 200 bytes each), and how many the library encodes at a
# time: until they are read, its results take some 3,000 bytes each.
MAX_PIECES, BATCH_PIECES = 120_000, 2_000
SLICE_BYTES = 1 << 18


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from a rank file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def _merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Every split of each token into two tokens, lowest rank first.

    Where a token overlaps itself (``aba`` in ``ab a ba``), its leftmost
    occurrence has to merge first.  That one's right part is the overlap, so
    splits go from the shortest right part to the longest.
    """
    return [(token[:k], token[k:]) for token in sorted(ranks, key=ranks.get) for k in range(len(token) - 1, 0, -1)
            if token[:k] in ranks and token[k:] in ranks]


class Codec:
    """Encoder of one rank file."""

    def __init__(self, content: bytes, pattern: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core as it is
        ranks = read_ranks(content)
        write = lambda token: "".join(CHAR_OF_BYTE[b] for b in token)
        self.tokenizer = Tokenizer(models.BPE(vocab={write(t): rank for t, rank in ranks.items()},
                                              merges=[(write(a), write(b)) for a, b in _merges(ranks)],
                                              ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.split = regex.compile(pattern).findall
        self.ids: dict[str, bytes] = {}  # of a piece, as packed 32-bit numbers

    def _learn(self, pieces: set[str]) -> None:
        new = list(pieces.difference(self.ids))
        if len(self.ids) + len(new) > MAX_PIECES:
            self.ids, new = {}, list(pieces)
        for k in range(0, len(new), BATCH_PIECES):
            part = new[k:k + BATCH_PIECES]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.ids[piece] = np.array(found.ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.split(text) for text in texts]
        self._learn(set(chain.from_iterable(split)))
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, pieces)), "<i4") for pieces in split]

    def offsets(self, texts: list[str]) -> list[np.ndarray]:
        """First character of each token; tokens that share a split character share its place."""
        out = []
        for pieces in map(self.split, texts):
            within = [[first for first, _ in found.offsets] for found in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]
            first = np.cumsum([0, *map(len, pieces)])[:-1]
            out.append(np.fromiter(chain.from_iterable(within), np.int64) + np.repeat(first, list(map(len, within))))
        return out


@lru_cache(maxsize=2)
def codec(ranks: bytes, pattern: str = SPLIT_PATTERN) -> Codec:
    return Codec(ranks, pattern)


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks).items()}


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([np.zeros(0, np.int32), *arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def encode(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text as an integer array, empty for null and empty texts.

    ``ranks`` is a rank file's content.  Names of special tokens in a text are
    ordinary text.
    """
    def run(texts: pa.Array) -> pa.Array:
        return _lists([ids for part in slices(texts, SLICE_BYTES) for ids in codec(ranks, pattern).encode(part)])

    return F.arrow_udf(run, "array<int>")(text)


def token_offsets(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """For each token id of ``encode``, the text's character (from 0) where it begins."""
    def run(texts: pa.Array) -> pa.Array:
        return _lists([at for part in slices(texts, SLICE_BYTES) for at in codec(ranks, pattern).offsets(part)])

    return F.arrow_udf(run, "array<int>")(text)


def _decoded(lists: pa.Array, ranks: bytes) -> pa.Array:
    # Characters that were split over tokens come together again.
    token = _token_bytes(ranks).__getitem__
    return pa.array([b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in lists], pa.binary())


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes of an id array; cast to string for the text.  Null gives no bytes."""
    return F.arrow_udf(lambda lists: _decoded(lists, ranks), "binary")(ids)


def encode_and_decode(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """``encode`` and ``decode`` of its ids in one pass: a struct (ids, decoded)."""
    def run(texts: pa.Array) -> pa.Array:
        parts = [_lists(codec(ranks, pattern).encode(part)) for part in slices(texts, SLICE_BYTES)]
        ids = pa.concat_arrays([_lists([]), *parts])
        return pa.StructArray.from_arrays([ids, pa.concat_arrays([pa.array([], pa.binary()), *(_decoded(part, ranks) for part in parts)])],
                                          ["ids", "decoded"])

    # Not to be run once for each of the fields.
    return F.arrow_udf(run, "struct<ids: array<int>, decoded: binary>").asNondeterministic()(text)
