"""Near-duplicates, components and repeated passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from revlens.llm import simhash, suffix_arrays, suffix_dedup
from revlens.llm.components import connected_components


def _roots(nodes, edges):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_rings(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == _roots({n for e in edges for n in e}, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_linked_pairs_match_brute_force(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):  # neighbours at 1 to 4 bits
        values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    found = simhash.linked_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"))
    assert {tuple(r) for r in found.collect()} == expected and expected


def test_majority_bits():
    rng = np.random.default_rng(0)
    lists = [rng.integers(0, 2**64, n, np.uint64).tolist() for n in (1, 2, 3, 254, 255, 256, 700, 0)]
    for hashes, got in zip(lists, simhash.majority_bits(lists)):
        assert int(got) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_group_copies_and_wordless_texts(documents, prose):
    texts = prose(4)
    rows = [(5, texts[0]), (3, "".join(c.upper() if c.isascii() else c for c in texts[0])), (9, texts[1]), (1, None), (2, " \n"), (4, ""),
            (5, texts[0]), (None, texts[2]), (8, "two words"), (7, "TWO  words")]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(rows)).collect()}
    assert found[5] == 3 and found[9] == 9 and found[1] == found[2] == found[4] == 1 and found[8] == 7 and found[None] is None
    kept = simhash.keep_one(documents(rows))
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect() if r.doc_id) == [(False, k) for k in (1, 3, 7, 9)]
    assert kept.where("doc_id is null").count() == 1 and kept.columns == documents(rows).columns
    assert simhash.near_duplicates(documents([])).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(5)
    for _ in range(60):
        text = rng.integers(0, rng.choice([1, 2, 30]) + 1, rng.integers(1, 150)).astype(np.uint8)
        data = text.tobytes()
        order = suffix_arrays.suffix_array(text)
        assert order.tolist() == sorted(range(len(data)), key=lambda k: data[k:])
        shared = [0] + [next((h for h, (x, y) in enumerate(zip(data[a:], data[b:])) if x != y), min(len(data) - a, len(data) - b))
                        for a, b in zip(order, order[1:])]
        assert suffix_arrays.common_prefixes(text, order, 20).tolist() == [min(s, 20) for s in shared]


def _removed(rows):
    """(bytes left, bytes removed, runs) of each document by looking up every window in a set."""
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        marks = bytearray(len(data))
        for k in range(len(data) - suffix_dedup.WINDOW + 1):
            window = data[k:k + suffix_dedup.WINDOW]
            if window in seen:
                marks[k:k + suffix_dedup.WINDOW] = b"\1" * suffix_dedup.WINDOW
            seen.add(window)
        runs = sum(m and not before for m, before in zip(marks, b"\0" + marks))
        out[key] = (bytes(d for d, m in zip(data, marks) if not m), sum(marks), runs)
    return out


def _with_repeats(prose):
    a, b, c, d = prose(4, seed=2, words=90)
    shared = b[150:290]
    return [(4, a), (2, a), (3, a[:200] + "X" + a[201:]), (10, c[:77] + shared + c[90:]), (11, d[:20] + shared + d[30:]), (6, b), (7, None), (8, ""),
            (9, "z" * 500), (12, "short"), (13, shared[:99]), (14, shared[:100]), (None, d + d), (15, "é" * 80)]


def test_repeated_passages_match_brute_force(documents, prose):
    rows = _with_repeats(prose)
    found = suffix_dedup.remove_repeats(documents(rows)).select("row.doc_id", "kept", "n_removed", "n_spans").collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == _removed(rows)
    assert suffix_dedup.remove_repeats(documents([])).count() == 0
    kept = {r.doc_id: r.text for r in suffix_dedup.keep_first(documents(rows)).collect()}
    assert 4 not in kept and kept[2] == rows[1][1] and 7 in kept and 14 not in kept


def test_repeated_rows_are_one_document(documents, prose):
    a, b, c = prose(3, seed=4, words=90)
    rows = [(1, a), (2, b + c[:200]), (2, b + c[:200]), (None, c), (None, c), (3, a[:200] + b[:200]), (3, a[:200] + b[:200])]
    expected = _removed(dict.fromkeys(rows))
    for parts in (1, 7):  # equal rows in one task, and in several
        found = suffix_dedup.remove_repeats(documents(rows).repartition(parts)).select("row.doc_id", "kept", "n_removed", "n_spans").collect()
        assert len(found) == len(rows)
        assert all((bytes(r.kept), r.n_removed, r.n_spans) == expected[r.doc_id] for r in found)
    assert suffix_dedup.keep_first(documents([(1, a), (1, a), (None, c), (None, c)])).count() == 4


def test_many_texts_without_a_key_stay_apart(documents, prose):
    """Among 8,000 different texts, of which every other one ends in a known passage, no other is cut."""
    passage, *starts = prose(8001, seed=8, words=30)
    texts = [start + (passage if k % 2 else "") for k, start in enumerate(starts)]
    found = suffix_dedup.remove_repeats(documents([(1, passage), *((None, t) for t in texts)])).select("row.text", "kept").collect()
    assert len(found) == 8001
    for row in found:
        start, kept = row.text.removesuffix(passage), bytes(row.kept).decode()
        assert start.startswith(kept) if start and start != row.text else kept == row.text


def test_common_anchors_are_spread(monkeypatch, documents, prose):
    """A line in many surroundings is filed window by window, with the same result."""
    monkeypatch.setattr(suffix_dedup, "SAMPLE_SHARE", 1)
    line, *texts = prose(61, seed=9, words=40)
    rows = [*enumerate((t[:150] + line[:80] + t[150:] for t in texts), 1), *_with_repeats(prose)[:1], (90, texts[3][:100] + line[:120]), (91, line)]
    rows = list({r[0]: r for r in rows}.values())
    table = documents(rows)
    common = suffix_dedup.common_anchors(table.select(F.col("doc_id").alias("doc"), F.lit(0).alias("part"), "text"))
    assert len(common)
    files = [suffix_dedup.contexts([t.encode() for _, t in rows], c)[3] for c in (common[:0], common)]
    most = [np.unique(f, return_counts=True)[1].max() for f in files]
    assert most[0] >= 60 and most[1] < 20
    found = suffix_dedup.remove_repeats(table).select("row.doc_id", "kept", "n_removed", "n_spans").collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == _removed(rows)


def test_windows_meet_across_shards(monkeypatch, prose):
    """Contexts of one anchor that fill several shards are still compared with each other."""
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 1)
    text = prose(1, words=40)[0].encode()[:150]
    batch = lambda doc: pa.RecordBatch.from_pydict({
        "anchor": pa.array([5], pa.int64()), "doc": pa.array([doc], pa.int64()), "part": pa.array([9], pa.int64()), "at": pa.array([51], pa.int64()), "body": [text]})
    found = [b.to_pydict() for b in suffix_dedup._match_shards(iter([batch(1), batch(2), batch(3)]))]
    assert found == [{"doc": [2], "part": [9], "at": [51]}, {"doc": [3], "part": [9], "at": [51]}]
