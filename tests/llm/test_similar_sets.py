"""Near-duplicates by shingle sets against all pairs; all texts are made up for the tests."""

from __future__ import annotations

import random

from revlens.llm import chosen_path, queries

FIELDS = "doc_id long, text string, n long, id long, key string, component long"


def expected(rows):
    sets = []
    for _, text in rows:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set())
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    least = {}
    for k, (doc, _) in enumerate(rows):
        least[find(k)] = min(doc, least.get(find(k), doc))
    return sorted((doc, len(sets[k]), least[find(k)], doc == least[find(k)]) for k, (doc, _) in enumerate(rows))


def changed(rng, text, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def check(spark, folder, rows):
    spark.createDataFrame([(doc, text, 1, 2, "x", 3) for doc, text in rows], FIELDS).write.parquet(f"{folder}/documents.parquet")
    assert sorted(map(tuple, queries.link_similar_documents(spark, folder).collect())) == expected(rows)


def test_components_equal_all_pairs(spark, scratch_dir, prose):
    rng = random.Random(4)
    base = prose(60, seed=3, words=80)
    common = " ".join(prose(1, seed=9, words=40))  # a passage that many texts share
    texts = [None, "", " \t\n", "One two", "one TWO", "one two three", base[0] * 2000, changed(rng, base[0] * 2000, 300)]
    texts += base + base[:5] + [changed(rng, base[k % 20], rng.randint(1, 5)) for k in range(150)]
    texts += [f"{common} {text[:150]}" for text in prose(80, seed=5, words=60)]
    ids = rng.sample(range(5000), len(texts))
    check(spark, f"{scratch_dir}/in", list(zip(ids, texts)))


def test_a_large_group_of_copies_is_not_compared_pair_by_pair(spark, scratch_dir, prose, monkeypatch):
    rng = random.Random(5)
    text = prose(1, seed=1, words=120)[0]
    compared = []
    confirm = chosen_path._confirmed
    monkeypatch.setattr(chosen_path, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    check(spark, f"{scratch_dir}/in", [(k, changed(rng, text, rng.randint(0, 5))) for k in range(500)])
    assert sum(compared) < 500 * 499 / 2 / 2


def test_nodes_too_large_for_one_task_branch(spark, scratch_dir, prose, monkeypatch):
    monkeypatch.setattr(chosen_path, "NODE_SHINGLES", 4000)
    rng = random.Random(6)
    text = prose(1, seed=2, words=100)[0]
    check(spark, f"{scratch_dir}/in", [(k, changed(rng, text, rng.randint(0, 6))) for k in range(150)])


def test_no_rows_and_rows_without_a_key(spark, documents):
    assert chosen_path.near_duplicates(documents([])).count() == 0
    found = chosen_path.near_duplicates(documents([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, None)]))
    assert sorted(((r.doc_id or 0), r.component_id or 0) for r in found.collect()) == [(0, 0), (0, 4), (4, 4), (4, 4)]
