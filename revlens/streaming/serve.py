"""Answer request logs continuously with Structured Streaming.

A request folder is read as a file stream in arrival order.  Each micro-batch
is answered with the same DataFrame code as the batch answerers, against the
static model table, and written to the sink as its own folder ``batch=<id>``
in overwrite mode: a batch replayed after a failure rewrites the same folder.
Redelivered copies are found in the sink itself: a batch leaves out every
request that an earlier batch has answered.  The stream therefore keeps no
state of its own, and the sink holds one answer per request however the
stream is cut, stopped or restarted.  Answers are sorted by request id, so a
lookup skips all parts of the sink outside of the batch's range of ids.
No time windows or watermarks apply; late ``sent_at`` values change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.operators import serving as sv
from revlens.operators.scoring import CategoryModel
from revlens.sources.versions import exists

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, sent_at timestamp, body string"
ANSWER_SCHEMA = "request_id bigint, status string, predictions array<string>, response string"


def _request_stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(REQUEST_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .parquet(source))


def unanswered(batch: DataFrame, batch_id: int, sink: str) -> DataFrame:
    """The requests of a batch that no earlier batch has answered."""
    spark = batch.sparkSession
    first, last = batch.agg(F.min("request_id"), F.max("request_id")).first()
    if first is None or not exists(spark, sink):
        return batch
    answered = (spark.read.schema(ANSWER_SCHEMA + ", batch bigint").parquet(sink)
                     .where((F.col("batch") < batch_id) & F.col("request_id").between(first, last)).select("request_id"))
    # Only ids that the batch asks for are left to compare with its rows.
    copies = answered.join(batch.select("request_id"), "request_id", "left_semi")
    return batch.join(copies, "request_id", "left_anti")


def _start(stream: DataFrame, answer: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
           available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        answers = answer(unanswered(batch, batch_id, sink))
        answers.sortWithinPartitions("request_id").write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def classify_stream(spark: SparkSession, source: str, model: CategoryModel, stop_words: DataFrame,
                    sink: str, checkpoint: str, files_per_batch: int = 1,
                    available_now: bool = True) -> StreamingQuery:
    """Start answering classification requests arriving under ``source``."""
    stop = stop_words.persist()

    def answer(batch: DataFrame) -> DataFrame:
        return sv.answer_classify_requests(sv.parse_classify_requests(batch), model, stop)

    return _start(_request_stream(spark, source, files_per_batch), answer, sink, checkpoint, available_now)


def recommend_stream(spark: SparkSession, source: str, model: DataFrame, sink: str, checkpoint: str,
                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start answering basket requests arriving under ``source`` (a stream-static join)."""
    table = model.select("product_id", "recommendations").persist()

    def answer(batch: DataFrame) -> DataFrame:
        return sv.answer_recommend_requests(sv.parse_recommend_requests(batch), table)

    return _start(_request_stream(spark, source, files_per_batch), answer, sink, checkpoint, available_now)


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    """The sink table: one answer per request id (the earliest batch's, should a copy exist)."""
    answers = spark.read.schema(ANSWER_SCHEMA + ", batch bigint").parquet(sink)
    first = F.min(F.struct("batch", "status", "predictions", "response")).alias("_a")
    return (answers.groupBy("request_id").agg(first)
                   .select("request_id", "_a.status", "_a.predictions", "_a.response"))
