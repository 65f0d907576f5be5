"""Quality classifier by importance resampling.

Two generative models count hashed words and word pairs: one over documents labelled good and
clean (the target), one over the whole corpus (the raw text).  A document's log weight is the
log ratio of its probabilities under the two for each n-gram, so text that the target lacks
weighs little, whatever kind it is.  Adding Gumbel noise to the log weights and taking the top k draws k
documents without replacement, each in proportion to its weight.  ``k`` is the number of
documents that look like the target, by a threshold calibrated on labelled rows.

A few insults in a long text hardly move that mean.  So n-grams that labelled rejects hold
clearly more often than the target does count once more, over the square root of the length,
which is how noise grows.  Groups of copies make many n-grams look rare in the target by chance,
so only large ratios are added there, and very large ones are cut, so that no n-gram decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bazaarflow.llm.common import as_one_column, labelled_rows, read_table, settle
from bazaarflow.llm.words import blocks, find_words, lower_ascii, span_hashes, text_bytes, window_hashes

BUCKETS = 1 << 20
LABELLED_LIMIT = 50_000  # labelled documents read for the target model and the calibration
PRIOR = 1.0  # count added to both models in every bucket
EVIDENCE = 5.0  # standard deviations by which labelled rejects must exceed the target
LEAST_RATIO = 0.7  # smaller log ratios are no evidence
MOST_RATIO = 2.5  # larger ones count as this in the evidence
SHARPNESS = 20.0  # power to which weights are raised; more makes the draw less random
GOOD_ROW_COST = 20  # losing one good document weighs as much as keeping 20 bad ones
SEED = 11


def hashed_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """The buckets of all words and word pairs (A-Z in lower case), and the text of each."""
    data, bounds = text_bytes(column)
    data = lower_ascii(data)
    words = find_words(data, bounds)
    hashes = span_hashes(data, words.begin, words.end)
    pairs, start = window_hashes(hashes, words.text, 2)
    buckets = np.concatenate([hashes, pairs]) & np.uint64(BUCKETS - 1)
    return buckets.astype(np.int64), np.concatenate([words.text, words.text[start]]), len(bounds) - 1


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all n-grams of ``docs`` by bucket.  Tasks send sums, the result is of fixed size."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for part in blocks(batches):
            total += np.bincount(hashed_ngrams(part.column("text"))[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray, rejected: np.ndarray) -> np.ndarray:
    """Two rows: the log ratio of the target's and the raw text's model for each bucket, and the
    part of it that labelled rejects confirm, 0 elsewhere."""
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratios = np.log((target + PRIOR) / (expected + PRIOR))
    usual = target * (rejected.sum() / max(target.sum(), 1))
    evident = rejected - usual > EVIDENCE * np.sqrt(usual + 1)
    return np.stack([ratios, np.where(evident & (ratios < -LEAST_RATIO), np.maximum(ratios, -MOST_RATIO), 0.0)])


def log_weights(column: pa.Array, ratios: np.ndarray) -> np.ndarray:
    buckets, text, texts = hashed_ngrams(column)
    whole, evidence = (np.bincount(text, weights=own[buckets], minlength=texts) for own in ratios)
    size = np.bincount(text, minlength=texts)
    return whole / np.maximum(size, 25) + evidence / np.sqrt(np.maximum(size / 2, 50))


def calibrate(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight below which most bad rows lie for the fewest good ones.

    It is halfway between the two kinds, but no further from the good ones than these spread:
    bad rows of another kind may lie in a wide gap.
    """
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    gain = np.cumsum(np.where(good, -GOOD_ROW_COST, 1))
    if not len(gain) or gain.max() <= 0:
        return -np.inf
    best = int(np.argmax(gain))
    middle, kept = weights[best : best + 2].mean(), weights[best + 1 :][good[best + 1 :]]
    return float(max(middle, kept.min() - kept.std()) if len(kept) else middle)


def train(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_LIMIT) -> tuple[np.ndarray, float]:
    """The log ratios, and the threshold from labelled rows that the models did not see.

    Without labelled rows of both kinds all ratios are 0, and nothing is rejected.
    """
    rows = labelled_rows(docs, labels, limit).withColumn("good", F.expr("quality > 0 and toxic = 0"))
    rows = settle(rows.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(2))))
    target, rejected = ngram_counts(rows.where("good and half = 0")), ngram_counts(rows.where("not good and half = 0"))
    if not target.any() or not rejected.any():
        return np.zeros((2, BUCKETS)), -np.inf
    ratios = log_ratios(target, ngram_counts(docs), rejected)
    held_out = weigh(rows.where("half = 1"), ratios, ["good"]).toArrow()
    return ratios, calibrate(held_out["log_weight"].to_numpy(), held_out["good"].to_numpy().astype(bool))


def weigh(docs: DataFrame, ratios: np.ndarray, keep_columns: list[str]) -> DataFrame:
    """Add ``log_weight`` to the named columns; null and blank texts have weight 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    schema = StructType([*docs.select(*keep_columns).schema, StructField("log_weight", DoubleType())])

    def measure(batches):
        for part in blocks(batches, "__text"):
            own = [part.column(i) for i in range(len(keep_columns))]
            yield pa.RecordBatch.from_arrays([*own, pa.array(log_weights(part.column("__text"), shared.value))], [*keep_columns, "log_weight"])

    return docs.select(*keep_columns, F.col("text").alias("__text")).mapInArrow(measure, schema)


def draw_keys(weighed: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``draw_key``: the log weight with Gumbel noise that depends on the row and ``seed``.

    Equal rows have equal keys, so they are taken or left together.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", "log_weight", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return weighed.withColumn("draw_key", SHARPNESS * F.col("log_weight") - F.log(-F.log(uniform)))


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 1000) -> float:
    """The k-th largest value, by counting in ever finer bins; rows stay where they are."""
    low, high, total = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= total:
        return -np.inf
    if k <= 0:
        return np.inf
    above = 0
    while True:
        width = (high - low) / bins
        if low + width <= low:
            return low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = dict(rows.where(F.col(column).between(low, high)).groupBy(place.alias("bin")).count().collect())
        for at in sorted(counts, reverse=True):
            if above + counts[at] >= k:
                break
            above += counts[at]
        inside = rows.where(F.col(column).between(low, high) & (place == at))
        low, high, left = inside.agg(F.min(column), F.max(column), F.count("*")).first()
        if low == high or above + left == k:
            return low


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, log_weight, draw_key, kept`` of every document."""
    docs = read_table(spark, folder, "documents")
    ratios, threshold = train(docs, read_table(spark, folder, "labels"))
    keys = settle(draw_keys(weigh(docs, ratios, ["doc_id"])))
    cut = kth_largest(keys, "draw_key", keys.where(F.col("log_weight") >= threshold).count())
    return keys.withColumn("kept", F.col("draw_key") >= cut)


def keep_resampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the draw takes, with their own columns."""
    ratios, threshold = train(docs, labels)
    keys = settle(draw_keys(weigh(docs, ratios, ["doc_id"])).select("log_weight", "draw_key"))
    cut = kth_largest(keys, "draw_key", keys.where(F.col("log_weight") >= threshold).count())
    drawn = draw_keys(weigh(as_one_column(docs), ratios, ["row", "doc_id"]))
    return drawn.where(F.col("draw_key") >= cut).select("row.*")
