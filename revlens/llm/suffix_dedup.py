"""Removal of byte strings that already occur earlier in a corpus, by suffix arrays.

Each byte covered by a ``WINDOW``-byte string that also starts earlier is
removed: in a document with a smaller id, or further up in the same one.

Suffix arrays hold about one megabyte each, so equal strings have to meet in the
same one.  Every window is filed under its anchor, the run of ``ANCHOR`` bytes
in it with the smallest hash: equal windows have equal anchors.  Neighbouring
windows mostly share one and stay together as a *context*.

Windows of an anchor with very many different surroundings are contexts of their
own instead, filed under a hash of the whole window, and so spread over the
tasks.  A sample of the corpus shows these anchors; which ones it finds changes
the load of the tasks, not the result.

1. Every task cuts its documents into contexts and reports their hashes.  Of
   equal contexts only the earliest can hold first occurrences.
2. A context whose anchor occurs in no different context has no other match.
   The texts of the rest are sorted by anchor and fill the shards.
3. Each shard builds its suffix array and common prefixes, which show the
   windows that start earlier in it.  Where an anchor goes on into the next
   shard, that one's windows are also looked up by binary search in the sorted
   windows of the shards before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import store
from revlens.llm.suffix_arrays import later_windows
from revlens.llm.texts import run_hashes, slices

WINDOW, ANCHOR = 100, 32
SHARD_BYTES = 1 << 20  # a shard's arrays take about eighty times as much
SLICE_BYTES = 1 << 20

# One in SAMPLE_SHARE pieces of the texts is searched for common anchors: those with COMMON_SAMPLED different
# contexts in the sample, about 10,000 in all, which fill a shard.
PIECE_CHARS, SAMPLE_SHARE, COMMON_SAMPLED = 1 << 14, 512, 20

# A context's place in its text, packed in a long that sorts like it: its first window's start, and in the
# lowest 7 bits its number of windows.  The text itself is named by its id and, as "part", a hash of it.
COUNT_BITS = 7
NO_ID = (1 << 63) - 1

# The anchor's position takes the low bits of its sort key, so a text may have 2 GB.
PLACE = np.uint64((1 << 31) - 1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = h * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling_hash(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` bytes."""
    width, part = 1, data.astype(np.uint64) + np.uint64(1)
    while 2 * width <= size:
        part, width = part[:-width] * np.uint64(pow(0x100000001B3, width, 1 << 64)) + part[width:], 2 * width
    # Two runs of a power of two, which may overlap, cover the whole.
    rest = size - width
    return _mixed(_mixed(part[:len(part) - rest]) + part[rest:])


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (size - width)], values[size - width:])


def contexts(texts: list[bytes], common: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (text number, first start, windows, anchor hash, context hash).

    Windows of the ``common`` anchors (sorted hashes) come one by one, with the window's hash for the anchor's.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    grams = rolling_hash(data, ANCHOR)
    anchors = (_smallest((grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), WINDOW - ANCHOR + 1) & PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(anchors)]
    starts = np.flatnonzero(np.arange(len(anchors)) + WINDOW <= ends[owner])
    anchor, owner = anchors[starts], owner[starts]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))[:len(starts)]
    if len(common):
        single = np.isin(grams[anchor], common)
        new |= single
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    start, owner, anchor = starts[first], owner[first], anchor[first]
    whole = run_hashes(data, start, start + count + WINDOW - 1)
    filed = grams[anchor]
    if len(common) and single.any():
        filed = np.where(single[first], rolling_hash(data, WINDOW)[start], filed)
    return owner, start - begins[owner], count, filed, _mixed(whole + count.astype(np.uint64))


def _order_key(key: str) -> Column:
    return F.coalesce(F.col(key), F.lit(NO_ID)).cast("long")


def _part(text: str) -> Column:
    return F.xxhash64(F.col(text))


def _sample_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text"), SLICE_BYTES):
            found = contexts([t.encode() for t in part])[3:]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["anchor", "context"])


def common_anchors(rows: DataFrame) -> np.ndarray:
    """Sorted hashes of the anchors that have very many different contexts, by a sample of (doc, part, text)."""
    pieces = F.sequence(F.lit(0), F.floor(F.length("text") / PIECE_CHARS).cast("int"))
    drawn = F.filter(pieces, lambda k: F.pmod(F.xxhash64("doc", "part", k), F.lit(SAMPLE_SHARE)) == 0)
    sample = rows.select("text", F.explode(drawn).alias("piece")).select(
        F.substring("text", F.col("piece") * PIECE_CHARS + 1, F.lit(PIECE_CHARS)).alias("text"))
    found = (sample.mapInArrow(_sample_contexts, "anchor long, context long").distinct()
             .groupBy("anchor").count().where(F.col("count") >= COMMON_SAMPLED).select("anchor").toArrow())
    return np.sort(found["anchor"].to_numpy().view(np.uint64))


def _file_contexts(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in slices(batch.column("text"), SLICE_BYTES):
            rows = batch.slice(done, len(part))
            done += len(part)
            owner, start, count, anchor, context = contexts([t.encode() for t in part], common)
            doc, text = (rows.column(c).to_numpy()[owner] for c in ("doc", "part"))
            at = (start << COUNT_BITS) | count
            # Copies within the slice need no comparing: they travel under a number of their own.
            order = np.lexsort((at, text, doc, context))
            after, before = order[1:], order[:-1]
            same = context[after] == context[before]
            again = same & (doc[after] == doc[before]) & (text[after] == text[before]) & (at[after] == at[before])
            copies = after[same & ~again]
            context[copies] = 0
            anchor[copies] = _mixed(_mixed((at ^ doc).view(np.uint64)[copies]) ^ text.view(np.uint64)[copies])
            # Rows equal in id and text are one document, so each of its places counts once.
            kept = np.delete(np.arange(len(at)), after[again])
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (anchor.view(np.int64), context.view(np.int64), doc, text, at)],
                                             ["anchor", "context", "doc", "part", "at"])


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors, docs, parts, places, bodies, done = [], [], [], [], [], set()
        for doc, part, text, found in zip(*(batch.column(c) for c in ("doc", "part", "text", "found"))):
            if (doc, part) in done:
                continue
            done.add((doc, part))
            data = text.as_py().encode()
            at, anchor = (found.values.field(c).to_numpy() for c in ("at", "anchor"))
            start = at >> COUNT_BITS
            end = start + (at & ((1 << COUNT_BITS) - 1)) + WINDOW - 1
            bodies += [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
            anchors.append(anchor)
            places.append(at)
            docs.append(np.full(len(at), doc.as_py(), np.int64))
            parts.append(np.full(len(at), part.as_py(), np.int64))
            if len(bodies) > 20_000:
                yield _context_batch(anchors, docs, parts, places, bodies)
                anchors, docs, parts, places, bodies = [], [], [], [], []
        if bodies:
            yield _context_batch(anchors, docs, parts, places, bodies)


def _context_batch(anchors: list, docs: list, parts: list, places: list, bodies: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(x)) for x in (anchors, docs, parts, places)), pa.array(bodies, pa.binary())],
                                      ["anchor", "doc", "part", "at", "body"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted contexts of a task, each place once, in tables of about SHARD_BYTES."""
    held, size, last = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        places = np.column_stack([batch.column(c).to_numpy() for c in ("anchor", "doc", "part", "at")])
        new = np.append(last is None or (places[0] != last).any(), (places[1:] != places[:-1]).any(axis=1))
        last = places[-1]
        if not new.all():
            batch = batch.filter(pa.array(new))
        for k in range(0, len(batch), 2000):
            part = batch.slice(k, 2000)
            held.append(part)
            size += part.column("body").nbytes
            if size >= SHARD_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that start earlier, from contexts sorted by anchor, document and place."""
    open_anchor, seen = None, np.zeros(0, np.uint64)  # sorted hashes of the open anchor's windows in shards before
    for shard in _shards(batches):
        anchor, doc, part, at = (shard.column(c).to_numpy() for c in ("anchor", "doc", "part", "at"))
        bodies = shard.column("body").to_pylist()
        order = np.lexsort((at, part, doc))  # the text's order is then that of the corpus
        text = np.frombuffer(b"".join([bodies[k] for k in order]), np.uint8)
        count = (at & ((1 << COUNT_BITS) - 1))[order]
        begins = np.cumsum(count + WINDOW - 1) - (count + WINDOW - 1)
        owner = np.repeat(np.arange(len(order)), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        windows = begins[owner] + offset
        flags = np.zeros(len(text), bool)
        flags[windows] = True
        later, _ = later_windows(text, flags, WINDOW)
        repeated = later[windows]
        hashes, of, last = rolling_hash(text, WINDOW)[windows], anchor[order][owner], anchor[-1]
        if anchor[0] == open_anchor and len(seen):
            mine = np.flatnonzero(of == open_anchor)
            near = np.minimum(np.searchsorted(seen, hashes[mine]), len(seen) - 1)
            repeated[mine] |= seen[near] == hashes[mine]
        new = hashes[(of == last) & ~repeated]
        seen = np.sort(np.concatenate([seen, new]) if last == open_anchor else new)
        open_anchor = last
        hit = np.flatnonzero(repeated)
        if len(hit):
            new = np.append(True, (np.diff(hit) != 1) | (owner[hit[1:]] != owner[hit[:-1]]))
            first = hit[new]
            length = np.diff(np.append(np.flatnonzero(new), len(hit)))
            row = order[owner[first]]
            start = at[row] - (at[row] & ((1 << COUNT_BITS) - 1)) + (offset[first] << COUNT_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(part[row]), pa.array(start | length)], ["doc", "part", "at"])


def repeated_windows(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, part, spans): per document with repeats, the packed places of all windows that also start earlier."""
    rows = docs.select(_order_key(key).alias("doc"), _part(text).alias("part"), F.col(text).alias("text")).where(F.length("text") > 0)
    common = common_anchors(rows)
    filed = rows.mapInArrow(lambda batches: _file_contexts(batches, common), "anchor long, context long, doc long, part long, at long")
    anchor = Window.partitionBy("anchor")
    before = lambda *columns: F.coalesce(reduce(and_, [F.lag(c).over(anchor.orderBy("context", "doc", "part", "at")) == F.col(c) for c in columns]), F.lit(False))
    known = filed.select(
        "anchor", "doc", "part", "at", before("context", "doc", "part", "at").alias("again"),
        ((F.col("context") == 0) | before("context")).alias("copy"),
        (F.min("context").over(anchor) != F.max("context").over(anchor)).alias("contested"))
    found = store(known.where("not again and (copy or contested)").drop("again"), "contexts")

    contested = found.where("not copy").groupBy("doc", "part").agg(F.collect_list(F.struct("at", "anchor")).alias("found"))
    matched = (rows.join(contested, ["doc", "part"]).select("doc", "part", "text", "found")
               .mapInArrow(_cut_contexts, "anchor long, doc long, part long, at long, body binary")
               .repartition("anchor").sortWithinPartitions("anchor", "doc", "part", "at")
               .mapInArrow(_match_shards, "doc long, part long, at long"))
    return (found.where("copy").select("doc", "part", "at").union(matched)
            .groupBy("doc", "part").agg(F.collect_list("at").alias("spans")))


def _without(data: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """The bytes outside of the packed spans, how many are inside, and in how many runs."""
    spans = np.sort(spans)
    start = spans >> COUNT_BITS
    end = np.maximum.accumulate(start + (spans & ((1 << COUNT_BITS) - 1)) + WINDOW - 1)
    first = np.append(True, start[1:] > end[:-1])
    begins, ends = start[first], end[np.append(first[1:], True)]
    kept = b"".join([data[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(data)])])
    return kept, len(data) - len(kept), len(begins)


def _remaining(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans):
        data = (text.as_py() or "").encode()
        out.append(_without(data, found.values.to_numpy()) if found.is_valid and len(found) else (data, 0, 0))
    kept, removed, runs = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                      ["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, kept, n_removed, n_spans) per input row; ``row`` holds the input row, ``kept`` the remaining bytes.

    ``key`` is a whole number.  Null texts count as empty.  Rows without a key
    come after all others; rows equal in key and text are one document, and
    keep the same bytes.
    """
    spans = repeated_windows(docs, key=key, text=text)
    rows = docs.select(F.struct("*").alias("row"), _order_key(key).alias("doc"), _part(text).alias("part"))
    # Not to be run once for every field that is read.
    cut = F.arrow_udf(_remaining, "struct<kept: binary, n_removed: long, n_spans: long>").asNondeterministic()
    return (rows.join(spans, ["doc", "part"], "left").select("row", cut(F.col(f"row.{text}"), F.col("spans")).alias("cut"))
            .select("row", "cut.*"))


def _whole_characters(kept: pa.Array) -> pa.Array:
    return pa.array([data.as_py().decode("utf-8", "ignore") for data in kept], pa.string())


def keep_first(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every repeated passage cut out of all texts but the earliest.

    Bytes of characters that a cut went through are dropped.  Documents of
    which nothing is left are dropped too, unless they were empty before.
    """
    cut = remove_repeats(docs, key=key, text=text).where((F.length("kept") > 0) | (F.col("n_removed") == 0))
    remaining = F.arrow_udf(_whole_characters, "string")(F.col("kept"))
    return cut.select(*[(remaining if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])
