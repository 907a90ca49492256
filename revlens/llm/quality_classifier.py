"""Text quality by naive Bayes features in a linear support vector machine.

Features say which hashed word n-grams a text holds: words, runs of punctuation,
and neighbouring pairs of them, the latter also with words reduced to their
case.  Each is scaled by the log ratio of
its frequencies in good and bad texts; a hinge-loss model over the scaled
features is fitted by dual coordinate descent, and its margins are calibrated
to probabilities.

The ratios are counted over all labelled texts.  The model itself is fitted on
a sample of them, at most about ``SAMPLE_ROWS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import small_side, store
from revlens.llm.texts import run_hashes, slices

BUCKET_BITS = 18
SAMPLE_ROWS = 10_000
SMOOTHING = 1.0
PENALTY, EPOCHS = 1.0, 20
SLICE_BYTES = 2 << 20

# Byte classes: white space parts tokens; letters and digits (non-ASCII included) make words.
SPACE, WORD, MARK = 0, 1, 2
_CLASS = np.full(256, MARK, np.uint8)
_CLASS[list(b" \t\n\r\x0b\x0c")] = SPACE
_CLASS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = WORD
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_AGAIN = np.uint64(0xA5A5A5A5A5A5A5A5)  # stands for a token equal to the one before


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text's n-grams: (text numbers, buckets), ordered by text."""
    data = [t.encode() for t in texts]
    sizes = np.array([len(d) for d in data], np.int64)
    stream = np.frombuffer(b"".join(data), np.uint8)
    if not len(stream):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    kind = _CLASS[stream]
    cuts = np.flatnonzero(np.append(True, (kind[1:] != kind[:-1]) | (owner[1:] != owner[:-1])))
    ends = np.append(cuts[1:], len(stream))
    real = kind[cuts] != SPACE
    start, end = cuts[real], ends[real]
    token = run_hashes(stream, start, end)
    text = owner[start]
    follows = np.append(False, text[1:] == text[:-1])[:len(text)]
    again = follows & np.append(False, token[1:] == token[:-1])[:len(text)]
    token = np.where(again, _AGAIN, token)
    capitals = np.append(0, np.cumsum((stream >= 65) & (stream <= 90)))
    upper = 2 * (capitals[end] - capitals[start]) > end - start
    form = np.where((kind[start] == WORD) & ~again, upper.astype(np.uint64) + np.uint64(1), token)
    second = np.flatnonzero(follows)
    pairs = [(x[second - 1] * _PAIR + x[second]) * _PAIR for x in (token, form)]
    grams = np.concatenate([token, *pairs])
    grams = ((grams ^ (grams >> np.uint64(31))) * _PAIR) >> np.uint64(64 - BUCKET_BITS)
    keys = np.unique((np.concatenate([text, text[second], text[second]]) << BUCKET_BITS) | grams.astype(np.int64))
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


@dataclass(frozen=True)
class Model:
    """Weight of each bucket, bias, and the calibration's slope and offset."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is good."""
        text, bucket = features(texts)
        margin = np.bincount(text, self.weights[bucket], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def descend(rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """Weights of the hinge-loss model with L2 penalty, by coordinate descent on its dual; the last one is the bias."""
    weights, dual = np.zeros(size + 1), np.zeros(len(rows))
    norms = np.array([v @ v + 1 for v in values])
    rng = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(rows)):
            gradient = labels[k] * (weights[rows[k]] @ values[k] + weights[-1]) - 1
            new = min(max(dual[k] - gradient / norms[k], 0.0), PENALTY)
            if new != dual[k]:
                step = (new - dual[k]) * labels[k]
                weights[rows[k]] += step * values[k]
                weights[-1] += step
                dual[k] = new
    return weights


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, with smoothed targets so that it stays finite."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    scale = max(float(np.abs(margins).mean()), 1e-9)
    inputs = np.column_stack([margins / scale, np.ones(len(margins))])
    loss = lambda c: np.sum(np.logaddexp(0, inputs @ c) - target * (inputs @ c)) + 1e-3 * c @ c
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ curve))
        hessian = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 2e-3 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (target - p) - 2e-3 * curve)
        while loss(curve + step) > loss(curve) and np.abs(step).max() > 1e-9:
            step /= 2
        curve += step
    return float(curve[0] / scale), float(curve[1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Good and bad texts that hold each bucket, summed over the task."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        good, done = batch.column("good").to_numpy(zero_copy_only=False), 0
        for part in slices(batch.column("text"), SLICE_BYTES):
            text, bucket = features(part)
            counts += np.bincount(bucket + (good[done + text].astype(np.int64) << BUCKET_BITS), minlength=2 << BUCKET_BITS).reshape(2, -1)
            done += len(part)
    held = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_pydict({"bucket": held, "bad": counts[0, held], "good": counts[1, held]})


def _buckets(texts: pa.Array) -> pa.Array:
    lists = []
    for part in slices(texts, SLICE_BYTES):
        text, bucket = features(part)
        lists += np.split(bucket.astype(np.int32), np.searchsorted(text, np.arange(1, len(part))))
    return pa.array(lists, pa.list_(pa.int32()))


def fit(labelled: DataFrame, *, text: str = "text", good: str = "good", key: str | None = None, rows: int = SAMPLE_ROWS) -> Model:
    """Fit on texts with a boolean label; at most about ``rows`` of them, evenly drawn, train the margin model.

    The draw depends on text and ``key``, so copies under different keys are
    drawn one by one.  The model does not depend on the order of the rows.
    Without texts of both kinds, every score is the share of good ones (a half if there are none at all).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = labelled.where(F.col(good).isNotNull()).select(
        body.alias("text"), F.col(good).alias("good"), F.xxhash64(body, *([] if key is None else [key]), F.lit("sample")).alias("place"))
    total, n_good = known.agg(F.count("*"), F.count_if("good")).first()
    if not 0 < n_good < total:
        share = (n_good + 1) / (total + 2)
        return Model(np.zeros(1 << BUCKET_BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    counted = known.mapInArrow(_count, "bucket long, bad long, good long").groupBy("bucket").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    table = counted.toArrow()  # a row for each of the fixed number of buckets at most
    counts = np.full((2, 1 << BUCKET_BITS), SMOOTHING)
    for row, name in enumerate(("bad", "good")):
        counts[row, table["bucket"].to_numpy()] += table[name].to_numpy()
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    drawn = known.where(F.pmod("place", F.lit(1_000_000)) < int(1_000_000 * min(1.0, rows / total)))
    sample = drawn.select("place", "good", F.arrow_udf(_buckets, "array<int>")("text").alias("buckets")).toArrow()
    sample = sample.take(pc.sort_indices(sample.select(["place", "good"]), [("place", "ascending"), ("good", "ascending")]))
    held = [np.asarray(x.values) for x in sample["buckets"]]
    values = [ratio[b] for b in held]
    is_good = sample["good"].to_numpy()
    # Every fifth text is left out of the descent and calibrates its margins; if these are not of both kinds, all texts do.
    apart = np.arange(len(held)) % 5 == 4
    inside = np.flatnonzero(~apart)
    weights = descend([held[k] for k in inside], [values[k] for k in inside], np.where(is_good[inside], 1.0, -1.0), 1 << BUCKET_BITS)
    margins = np.array([weights[b] @ v + weights[-1] for b, v in zip(held, values)])
    if len(np.unique(is_good[apart])) < 2:
        apart[:] = True
    slope, offset = calibrate(margins[apart], is_good[apart])
    return Model((weights[:-1] * ratio).astype(np.float32), float(weights[-1]), slope, offset)


def score(text: Column, model: Model) -> Column:
    """Probability that a text is good, from 0 to 1; a null text counts as empty."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part) for part in slices(texts, SLICE_BYTES))]))

    return F.arrow_udf(run, "double")(text)


def with_labels(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", label: str = "quality", text: str = "text") -> DataFrame:
    """(key, text, good) of the documents that have a label of 0 or 1; contradicting labels of one document count as 0."""
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg((F.min(label) == 1).alias("good"))
    return docs.select(key, F.col(text).alias("text")).join(small_side(store(marks, "labels")), key).select(key, "text", "good")
