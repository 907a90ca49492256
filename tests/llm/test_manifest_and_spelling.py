"""The Merkle manifest and the search for spelling variants against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from zlib import crc32

import pytest
import regex
from pyspark.sql import functions as F

from revlens.llm import merkle, queries, spelling

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, path string, size long"


def table(spark, folder, rows):
    spark.createDataFrame([(*row, "x", "y", 1) for row in rows], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    return folder


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc, text, lang, source, n):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n, text)))


def climb(nodes):
    """The root of some digests, and for each the siblings on its way up with its place among them."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, at in enumerate(places):
            run = nodes[at // 3 * 3:at // 3 * 3 + 3]
            paths[k].append((run[:at % 3], run[at % 3 + 1:]))
            places[k] = at // 3
        nodes = [h(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected_manifest(rows):
    rows = sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[3])]
    trees = [climb([leaf_of(*r) for r in g]) for g in groups]
    root, tops = climb([subroot for subroot, _ in trees])
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            now = leaf_of(row[0], row[1] and row[1].replace("\n", ""), *row[2:]) if crc32(str(row[0]).encode()) % 2 == 0 else leaf_of(*row)
            for before, after in path + top:
                now = h(*before, now, *after)
            proof = h(*(x for before, after in path + top for x in before + after))
            yield row[0], leaf_of(*row), subroot, root, proof, now, now == root


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9, None: 4, "b": 1, "é": 28}, {"hot": 2200, None: 1, "": 3}])
def test_manifest_equals_a_plain_tree(spark, scratch_dir, sizes):
    rng = random.Random(1)
    ids = iter(rng.sample(range(10_000), sum(sizes.values())))
    rows = [(next(ids), rng.choice([None, "", "a\nb", "ünï\n", "plain"]), rng.choice(["en", None]), source, rng.choice([None, 3, 12]))
            for source, n in sizes.items() for _ in range(n)]
    rows[0] = (rows[0][0], "line\n" * 250_000, "en", rows[0][3], 5)
    got = queries.verify_documents(spark, table(spark, f"{scratch_dir}/in", rows)).collect()
    assert sorted(map(tuple, got)) == sorted(expected_manifest(rows))


def test_manifest_of_no_rows_and_of_repeated_ones(spark, scratch_dir):
    assert queries.verify_documents(spark, table(spark, f"{scratch_dir}/none", [])).count() == 0
    row, keyless = (7, "twice", "en", "s", 5), (None, None, None, None, None)
    filed = merkle.manifest(spark.createDataFrame([row[:4], row[:4], keyless[:4]], "doc_id long, text string, lang string, source string"),
                            ["doc_id", "text"], key="doc_id", group="source", keep=("lang", "text")).withColumn(
        "back", merkle.folded(merkle.leaf(F.col("doc_id"), F.col("text")), F.col("path")))
    assert sorted((r.doc_id or 0, r.lang or "") for r in filed.collect()) == [(0, ""), (7, "en"), (7, "en")]
    assert all(r.back == r.root for r in filed.collect())


def edits(word, letters):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return found - {word}


def expected_variants(n):
    letters = set("".join(n))
    near = {w: edits(w, letters) & n.keys() for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        yield w, n[w], len(near[w]), form[w], form[w] and n[form[w]], root


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(300)} | {"z" * 47, "z" * 48, "z" * 49, "z" * 60 + "y", "z" * 61}
    n = {w: rng.choice([2, 5, 40, 50, 700, 9000]) for w in words}
    got = spelling.variants(spark.createDataFrame(list(n.items()), "word string, n long"))
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected_variants(n), key=str)


def test_words_of_documents(spark, scratch_dir, prose):
    texts = [None, "", "Straße straßen", "ÉCOLES Écoles ÷×÷×÷×÷ ÷×÷×÷×÷", "abcdefgh " * 60_000 + "x" * 300_000, *(t * 2 for t in prose(150, words=80))]
    rows = [(k, t, None, "s", 1) for k, t in enumerate(texts)] + [(3, texts[3], None, None, None)]
    count = Counter()
    for doc, text, *_ in rows:
        for run in regex.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{doc}:{run}".encode())
            count[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    n = {w: c for w, c in count.items() if len(w) >= 7 and c >= 2}
    got = queries.group_spellings(spark, table(spark, f"{scratch_dir}/in", rows))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected_variants(n), key=str)
    assert queries.group_spellings(spark, table(spark, f"{scratch_dir}/none", [])).count() == 0
