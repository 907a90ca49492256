"""Sources and sinks on files the tests write: dumps, category lines, staging, models, registry, streams.

Records, ids, tags and request bodies below are made up for the tests.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import serving
from revlens.sources import  registry, staging
from revlens.streaming import serve


def body(i, dump, crlf=False):
    lines = [f"product/productId: B{i:09d}", f"product/title: {dump} item {i}", "product/price: 1.0",
             f"review/userId: U{i % 7}", "review/profileName: x", "review/helpfulness: 0/0", "review/score: 4.0",
             "review/time: 1", "review/summary: s", f"review/text: text {i} " + "word " * (i % 50)]
    return ("\r\n" if crlf else "\n").join(lines)


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    spark.conf.set("spark.sql.files.openCostInBytes", old_cost)


def test_stream_answers_equal_batch_answers_across_restarts(spark, scratch_dir):
    # Request bodies made up for the test; request 2 is delivered twice, in different files.
    rows = [(i, f'{{"inputs": {{"customer_id": "A{i}", "basket": ["B{i % 3}"]}}}}') for i in range(12)]
    rows.insert(9, (2, rows[2][1]))
    requests = spark.createDataFrame(rows, "request_id bigint, body string").select(
        "request_id", F.current_timestamp().alias("received_at"), F.lit(None).cast("timestamp").alias("sent_at"), "body")
    model = spark.createDataFrame([("B0", ["B1", "B2"]), ("B1", ["B0"])], "product_id string, recommendations array<string>")
    source, sink, ck = (os.path.join(scratch_dir, n) for n in ("in", "out", "ck"))
    pdf = requests.toPandas()
    for part in range(0, 13, 4):
        pdf.iloc[part:part + 4].to_parquet(_mk(source, f"part-{part:03d}.parquet"), coerce_timestamps="us",
                                           allow_truncated_timestamps=True)
        if part in (4, 12):
            serve.recommend_stream(spark, source, model, sink, ck).awaitTermination()
    streamed = {r["request_id"]: (r["status"], r["predictions"]) for r in serve.read_answers(spark, sink).collect()}
    batch = {r["request_id"]: (r["status"], r["predictions"])
             for r in serving.answer_recommend_requests(serving.parse_recommend_requests(requests), model).collect()}
    assert streamed == batch and len(streamed) == 12


def _mk(folder, name):
    os.makedirs(folder, exist_ok=True)
    return os.path.join(folder, name)
