"""Shard placement, WARC archives and the whole pipeline."""

from __future__ import annotations

import hashlib
import io

import numpy as np
import pytest

import corpus_pipeline
from revlens.llm import sharding, warc


def test_lookup_table_is_even_and_stable():
    shards = [f"s{k}" for k in range(10)]
    table = sharding.lookup_table(shards, 2003)
    assert np.ptp(np.bincount(table)) <= 1
    fewer = sharding.lookup_table(shards[:-1], 2003)
    assert np.mean((table != fewer) & (table != 9)) < 0.1  # few slots move besides those of the shard that left
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.lookup_table(wrong)
    with pytest.raises(ValueError):
        sharding.lookup_table(shards, 2001)


def test_every_row_gets_one_shard(documents):
    rows = documents([(k % 50, f"t{k}") for k in range(300)] + [(None, f"n{k}") for k in range(100)])
    placed = sharding.place(rows, ["a", "b", "c"])
    assert placed.count() == 400 and sorted(placed.columns) == sorted(rows.columns)
    by_id = placed.where("doc_id is not null").select("doc_id", "shard").distinct()
    assert by_id.count() == 50 and placed.where("doc_id is null").select("shard").distinct().count() == 3


def test_archive_round_trip(spark, scratch_dir):
    long, short = "<p>é</p>" * 200, "<p>short</p>"
    pages = [(1, "http://a/1", long), (5, None, long), (3, "http://a/ 3\n", long), (2, "u", short), (4, "u", short), (6, "u", None), (None, "u", long), (7, "u", "")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/archives")
    rows = warc.read_archives(files).collect()
    assert len(rows) == len(pages) and {r.problem for r in rows} == {None}
    sources = {k: (h or "").encode() for k, _, h in pages}
    for r in rows:
        data = sources[r.record_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = r.record_id in (1, 3, None)
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == data
    assert {r.record_id: r.target_uri for r in rows}[3] == "http://a/%203%0A"
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")).count() == 0


def test_damaged_records_are_named(scratch_dir):
    records = [warc.record(k, "u", b"payload %d " % k * 30, None, False, "2026-01-01T00:00:00Z") for k in range(200)]
    path, count = warc.write_file(iter(records), scratch_dir)
    data = open(path, "rb").read()
    assert count == 200 and list(warc.frames(io.BytesIO(data))) == records
    with pytest.raises(ValueError):
        list(warc.frames(io.BytesIO(data[:-3])))
    assert warc.parse(records[0])["problem"] is None
    assert warc.parse(records[0][:-5])["problem"] == "wrong length"
    assert warc.parse(records[0].replace(b"payload 0", b"payload 1"))["problem"] == "wrong digest"
    assert warc.parse(b"junk")["problem"] == "not a WARC record"


def test_pipeline(spark, prose, scratch_dir, tokenizer_dir):
    clean = [" ".join(f"the {w}" for w in t.split()) for t in prose(8, seed=9, words=70)]
    item = " ".join(clean[5].split()[10:40])
    rows = [(k, t, "en", "s", len(t)) for k, t in enumerate(clean)]
    rows += [(20, clean[0], "en", "s", 0), (21, " | ".join(clean[1].split()), "en", "s", 0), (22, None, None, None, None), (23, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 6, 7]
    assert all(found[k].text == clean[k] and found[k].n_tokens == len(found[k].ids) for k in found)
