"""Token counts by a finite-state transducer compiled from a byte-level BPE tokenizer.

Counting tokens needs no token ids.  A byte-level BPE vocabulary is compiled
into a deterministic transducer over bytes: each transition carries how many
tokens it adds to (or, when a merge swallows earlier tokens, takes from) the
encoding of what has been read of the current word.  The sum over a word's
transitions is its token count.

Two facts make the machine finite.  A token sequence is the tokenizer's own
encoding exactly when each neighbouring pair is (Berglund and van der Merwe,
"Formalizing BPE Tokenization"), so the last token of a prefix's encoding
decides how it goes on.  And only suffixes that begin some vocabulary token can
still become part of a token, so a state keeps the last tokens at those places
alone.  States are compiled when a text first reaches them.

A batch of texts is one byte stream, cut into equal chunks that step through
the transducer side by side.  A chunk's map from entry to exit state is
constant once a word starts inside it; a scan over the chunks hands each exit
state to the bytes before the next chunk's first word start.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.bytelevel import BYTE_OF_CHAR, CHAR_OF_BYTE
from revlens.llm.texts import slices

CHUNK = 64
# Compiled states a worker keeps (about 0.6 KB each); past it the machine is compiled anew.
MAX_STATES = 250_000

OUTSIDE, ROOT = 0, 1
LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4


@lru_cache(maxsize=1)
def _char_classes() -> np.ndarray:
    """The split pattern's class of every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for match in regex.finditer(pattern, everything):
            first, last = ord(match[0][0]), ord(match[0][-1])
            classes[first:last + 1] = kind
    classes[0xD800:0xE000] = OTHER
    return classes


def word_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Flag each code point at which the tokenizer's split pattern begins a new word.

    The pattern takes contractions ('s, 't, 're, 've, 'm, 'll, 'd), runs of
    letters, numbers or other characters with one blank before them, and white
    space, whose last character before a word stands apart from the rest.
    """
    n = len(points)
    kind = _char_classes()[points]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    before = np.empty(n, np.uint8)
    before[:1], before[1:] = 0, kind[:-1]
    before[first[:n]] = 0
    after = np.empty(n, np.uint8)
    after[-1:], after[:-1] = 0, kind[1:]
    after[first[1:]] = 0
    blank = points == 32
    after_blank = np.zeros(n, bool)
    after_blank[1:] = blank[:-1]
    after_blank &= before == SPACE
    starts = kind != before
    space = kind == SPACE
    starts &= space | ~after_blank                      # a word takes the blank before it
    starts |= space & (after != 0) & (after != SPACE)   # the last white space before a word
    quotes = np.flatnonzero((points == 39) & starts & (after == LETTER))
    if len(quotes):
        ends = np.searchsorted(text_starts, quotes, side="right")
        limit = np.append(text_starts, n)[ends]
        one = points[quotes + 1]
        has_two = quotes + 2 < limit
        two = np.where(has_two, points[np.minimum(quotes + 2, n - 1)], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        starts[quotes[short | long] + 1] = False
        starts[quotes[long] + 2] = False
        after_short, after_long = quotes[short] + 2, quotes[long] + 3
        rest = np.concatenate([after_short[after_short < limit[short]], after_long[after_long < limit[long]]])
        starts[rest] = True
    starts |= first[:n]
    return starts


class CountingTransducer:
    """Deterministic byte transducer whose transitions carry emitted token counts."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        added = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.model = Tokenizer.from_str(tokenizer_json).model
        vocabulary = spec["model"]["vocab"]
        self.tokens = {bytes(BYTE_OF_CHAR[c] for c in token) for token in vocabulary if token not in added}
        self.beginnings = {token[:k] for token in self.tokens for k in range(1, len(token))}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.known: dict[tuple, int] = {}
        self.states: list[tuple] = [()]
        self.column = np.full(256, -1, np.int16)  # of the tables, for each byte met so far
        self.bytes: list[int] = []
        self.next = np.zeros((1024, 0), np.int32)
        self.emit = np.zeros((1024, 0), np.int8)
        self._number((b"", ((None, 0),)))

    def _columns(self, stream: np.ndarray) -> np.ndarray:
        """The stream as table columns; bytes not met before get a new one."""
        present = np.flatnonzero(np.bincount(stream, minlength=256))
        new = present[self.column[present] < 0]
        if len(new):
            self.column[new] = np.arange(len(self.bytes), len(self.bytes) + len(new))
            self.bytes += new.tolist()
            rows = len(self.next)
            self.next = np.hstack([self.next, np.full((rows, len(new)), -1, np.int32)])
            self.emit = np.hstack([self.emit, np.zeros((rows, len(new)), np.int8)])
            self.next[OUTSIDE] = OUTSIDE
        return self.column.astype(np.uint8)[stream]

    def _number(self, state: tuple) -> int:
        number = self.known.get(state)
        if number is None:
            number = self.known[state] = len(self.states)
            self.states.append(state)
            if number >= len(self.next):
                self.next = np.concatenate([self.next, np.zeros_like(self.next)])
                self.emit = np.concatenate([self.emit, np.zeros_like(self.emit)])
            self.next[number] = -1
        return number

    def _neighbours(self, left: bytes | None, right: bytes) -> bool:
        """Whether the tokenizer encodes ``left + right`` as these two tokens."""
        if left is None:
            return True
        pair = (left, right)
        fits = self.pairs.get(pair)
        if fits is None:
            found = self.model.tokenize("".join(CHAR_OF_BYTE[b] for b in left + right))
            fits = self.pairs[pair] = len(found) == 2 and len(found[0].value) == len(left)
        return fits

    def compile(self, number: int, column: int) -> None:
        """Add the transition from a state on a byte, given by its column.

        A state is the longest suffix read that begins a token, and for each
        place in it (0 = now) the last token and the token count relative to
        now; places from which no token can start any more hold nothing.
        """
        suffix, places = self.states[number]
        text = suffix + bytes([self.bytes[column]])
        for size in range(len(text), 0, -1):
            place = places[size - 1]
            token = text[-size:]
            if place and token in self.tokens and self._neighbours(place[0], token):
                break
        else:
            raise ValueError(f"the vocabulary lacks byte {self.bytes[column]}")
        gained = place[1] + 1
        keep = next((k for k in range(len(text), 0, -1) if text[-k:] in self.beginnings), 0)
        new = [(token, 0)]
        for k in range(1, keep + 1):
            old = places[k - 1]
            new.append((old[0], old[1] - gained) if old and text[-k:] in self.beginnings else None)
        target = self._number((text[-keep:] if keep else b"", tuple(new)))
        self.next[number, column], self.emit[number, column] = target, gained

    def _step(self, state: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        target = self.next[state, column]
        missing = np.flatnonzero(target < 0)
        if len(missing):
            for key in np.unique(state[missing].astype(np.int64) * 256 + column[missing]).tolist():
                self.compile(key >> 8, key & 255)
            target = self.next[state, column]
        return target, self.emit[state, column]

    def emissions(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens that each byte of the stream adds, given where its words start."""
        if len(self.states) > MAX_STATES:
            self.reset()
        n = len(stream)
        lanes = -(-n // CHUNK)
        grid = np.zeros(lanes * CHUNK, np.uint8)
        grid[:n] = self._columns(stream)
        begins = np.zeros(lanes * CHUNK, bool)
        begins[:n] = starts
        grid, begins = np.ascontiguousarray(grid.reshape(lanes, CHUNK).T), np.ascontiguousarray(begins.reshape(lanes, CHUNK).T)
        out = np.zeros((CHUNK, lanes), np.int8)
        state = np.full(lanes, OUTSIDE, np.int32)
        for k in range(CHUNK):
            state[begins[k]] = ROOT
            state, out[k] = self._step(state, grid[k])
        # The scan: hand exit states on to the bytes before each chunk's first word start.
        heads = np.where(begins.any(axis=0), begins.argmax(axis=0), CHUNK)
        waiting = np.flatnonzero(heads > 0)
        while len(waiting):
            ready = waiting[state[waiting - 1] != OUTSIDE]
            lane, now = ready, state[ready - 1]
            for k in range(CHUNK):
                going = heads[lane] > k
                ended = ~going
                whole = lane[ended]
                state[whole] = np.where(heads[whole] == CHUNK, now[ended], state[whole])
                lane, now = lane[going], now[going]
                if not len(lane):
                    break
                now, out[k, lane] = self._step(now, grid[k, lane])
            state[lane] = now
            waiting = np.setdiff1d(waiting, ready, assume_unique=True)
        return out.T.reshape(-1)[:n]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text; added tokens inside a text count one each."""
        counts = np.zeros(len(texts), np.int64)
        pieces, owners = [], []
        for k, text in enumerate(texts):
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                counts[k] += len(parts) - 1
                parts = [p for p in parts if p]
            else:
                parts = [text] if text else []
            pieces += parts
            owners += [k] * len(parts)
        if not pieces:
            return counts
        joined = "".join(pieces)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])[:-1]])
        starts = word_starts(points, text_starts)
        stream = np.frombuffer(joined.encode(), np.uint8)
        leads = np.flatnonzero((stream & 0xC0) != 0x80)
        byte_starts = np.zeros(len(stream), bool)
        byte_starts[leads[starts]] = True
        sums = np.add.reduceat(self.emissions(stream, byte_starts), leads[text_starts], dtype=np.int64)
        np.add.at(counts, owners, sums)
        return counts


@lru_cache(maxsize=2)
def _transducer(tokenizer_json: str) -> CountingTransducer:
    return CountingTransducer(tokenizer_json)


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Tokens in a text as the tokenizer's library counts them, without added begin or end.

    ``tokenizer_json`` is the content of a byte-level BPE ``tokenizer.json``.
    Added tokens written out in a text count as one.  Null and empty texts
    have no tokens.
    """
    def count(texts: pa.Array) -> pa.Array:
        machine = _transducer(tokenizer_json)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *map(machine.count, slices(texts))]))

    return F.arrow_udf(count, "bigint")(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512, *, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed a context of ``limit``.

    Keeps only the key of the input's columns; rows with equal or null keys
    each get their own row.
    """
    counted = docs.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col(text), tokenizer_json).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
