"""Drift of predicted categories, audit of category labels, line pairs and stateless streams, on small rows."""

from __future__ import annotations

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from revlens.operators.ordering import pair_with_previous
from revlens.plans.category_model import cross_scored, label_audit
from revlens.streaming import serve


@pytest.mark.parametrize("numbers", [range(50), [7], [], [-1 << 40, -3, 0, 65535, 65536, 65537, 1 << 20, (1 << 32) - 1, 1 << 32, 1 << 50, (1 << 62) + 1]])
def test_every_row_meets_the_one_before_it_over_any_gap(spark, numbers):
    rows = [(n, None if n == 0 else f"line {n}") for n in numbers]
    shuffled = random.Random(1).sample(rows, len(rows))
    paired = pair_with_previous(spark.createDataFrame(shuffled, "at bigint, line string").repartition(5), "at", ["line"])
    found = sorted((r["at"], r["line"], r["prev_at"], r["prev_line"]) for r in paired.collect()) if rows else paired.collect()
    assert found == [(*row, *before) for row, before in zip(rows, [(None, None), *rows])]


def test_audit_finds_the_product_under_the_wrong_category(spark):
    words = {"pets": "leash kennel puppy bark", "tools": "hammer drill wrench bolt"}
    rows = [(k, f"{words[label]} {k % 3}", label, f"{label}{k % 10}", k % 5) for k, label in enumerate(["pets", "tools"] * 20)]
    rows += [(100, words["pets"], "tools", "stray", 0), (101, words["pets"], "tools", "stray", 0)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, label string, product_id string, fold bigint")
    stop_words = spark.createDataFrame([("the",)], "word string")
    found = {r["product_id"]: r for r in label_audit(cross_scored(texts, stop_words).withColumnRenamed("label", "cat1")).collect()}
    assert [p for p, r in found.items() if r["suspect"]] == ["stray"]
    assert found["stray"]["n_reviews"] == 2 and found["stray"]["suggested"] == "pets"
    assert abs(found["stray"]["p_listed"] + found["stray"]["p_suggested"] - 1) < 1e-9
    alone = label_audit(cross_scored(texts.where("fold = 0"), stop_words).withColumnRenamed("label", "cat1"))
    assert alone.where("p_listed is not null or suggested is not null or suspect is not null").count() == 0 < alone.count()


def test_copies_after_a_restart_get_no_second_answer_and_no_state_is_kept(spark, scratch_dir):
    source, sink, progress = (os.path.join(scratch_dir, name) for name in ("requests", "answers", "progress"))
    model = spark.createDataFrame([("P1", ["P2"])], "product_id string, recommendations array<string>")
    # Requests made up for the test; each delivery repeats some of the one before.
    for ids in ([1, 2, 2, 3], [3, 1, 9], [9, 2], [4]):
        requests = spark.createDataFrame([(k,) for k in ids], "request_id bigint").select(
            "request_id", F.current_timestamp().alias("received_at"), F.current_timestamp().alias("sent_at"),
            F.lit('{"inputs": {"customer_id": "c", "basket": ["P1"]}}').alias("body"))
        requests.coalesce(1).write.mode("append").parquet(source)
        serve.recommend_stream(spark, source, model, sink, progress).awaitTermination()
    assert sorted(r["request_id"] for r in spark.read.parquet(sink).collect()) == [1, 2, 3, 4, 9]
    assert not os.path.exists(os.path.join(progress, "state"))
