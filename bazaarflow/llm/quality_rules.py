"""Quality rules: an isolation forest over each document's rule statistics.

Random splits isolate an unusual row after few steps, so a short mean path marks it as an
anomaly.  The forest sees by how much each statistic exceeds what good documents show, so
that a good document with one odd but harmless trait is not taken for an anomaly.  The path
length below which a document is rejected is calibrated on the labelled rows that did not grow
the trees.

All labelled documents take part, half of them on each side.  What good documents show is the
maximum over their half, every tree draws its few rows from its whole half (that they are few is
what sets anomalies apart), and the calibration counts every row of the other half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaarflow.llm.common import as_one_column, read_table, settle
from bazaarflow.llm.words import _BASE, blocks, find_words, mix, span_hashes, text_bytes, window_hashes

TREES = 100
TREE_ROWS = 256
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
BAD_SHARE = 0.03  # of the rows that the trees grow on
PATH_STEPS = 1000  # path lengths are calibrated to this part of a step
SEED = 7
GOOD_ROW_COST = 50  # rejecting one good document weighs as much as keeping 50 bad ones

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SHAPES = ["n_upper", "n_marks", "n_lines"]
_FEATURES = ["symbols", "capitals", "marks", "dup_lines", "repeats"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in "!?=_~^@+{}[]()/\\\"'`:;"]] = True


def rule_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts behind the rules for each text; nulls and empty texts have zeros.

    ``word_chars``: code points in words; ``n_symbols``: characters ``#*$%&|<>``;
    ``n_dup_lines``: lines with a word that equal an earlier line; ``n_repeat_words``: words
    inside five-word windows that occur at least twice in the text.
    """
    data, bounds = text_bytes(column)
    texts = len(bounds) - 1
    words = find_words(data, bounds)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    chars = np.bincount(words.text, weights=points[words.end] - points[words.begin], minlength=texts)

    # A line ends before a line feed or at the end of its text.
    feeds = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([bounds[:-1], feeds + 1]))
    line_text = np.searchsorted(bounds[:-1], begin, side="right") - 1
    end = np.minimum(np.concatenate([begin[1:], bounds[-1:]]), bounds[1:][line_text])
    ends_in_feed = (end > begin) & (data[np.maximum(end - 1, 0)] == 10) if len(data) else np.zeros(len(end), bool)
    end = end - ends_in_feed
    worded = np.searchsorted(words.begin, end) > np.searchsorted(words.begin, begin)
    begin, end, line_text = begin[worded], end[worded], line_text[worded]
    lines = np.bincount(line_text, minlength=texts)
    keys = mix(span_hashes(data, begin, end) + line_text.astype(np.uint64) * _BASE)
    _, first = np.unique(keys, return_index=True)
    distinct = np.bincount(line_text[first], minlength=texts)

    hashes = span_hashes(data, words.begin, words.end)
    windows, start = window_hashes(hashes, words.text)
    keys = mix(windows + words.text[start].astype(np.uint64) * _BASE)
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    twice = start[size[group] > 1]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + 5, -1)
    repeated = np.bincount(words.text[np.cumsum(cover[:-1]) > 0], minlength=texts)

    return {
        "n_words": words.counts,
        "word_chars": chars.astype(np.int64),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": lines - distinct,
        "n_repeat_words": repeated,
        "n_upper": per_text(_UPPER[data]),
        "n_marks": per_text(_MARK[data]),
        "n_lines": lines,
    }


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Shares of the counts on a log scale; the added constants steady those of short texts."""
    words, chars, lines = stats["n_words"] + 20, stats["word_chars"] + 100, stats["n_lines"] + 5
    shares = [
        stats["n_symbols"] / words,
        stats["n_upper"] / chars,
        stats["n_marks"] / words,
        stats["n_dup_lines"] / lines,
        stats["n_repeat_words"] / words,
    ]
    return np.log1p(20 * np.column_stack(shares))


def base_failed(stats: dict[str, np.ndarray]) -> np.ndarray:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def _expected_path(rows: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree of ``rows`` rows."""
    rows = np.asarray(rows, float)
    some = np.maximum(rows, 2)
    return np.where(rows > 1, 2 * (np.log(some - 1) + np.euler_gamma) - 2 * (some - 1) / some, 0)


@dataclass
class IsolationForest:
    """Trees as flat arrays; ``child`` is the left child's number, the right one follows it,
    and 0 marks a leaf."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    length: np.ndarray

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int = TREES, size: int = TREE_ROWS, seed: int = SEED) -> IsolationForest:
        random = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(max(size, 2))))
        columns: list[list[list[float]]] = []
        for _ in range(trees):
            sample = rows[random.choice(len(rows), min(size, len(rows)), replace=False)]
            nodes = [[0, 0.0, 0, 0.0]]
            todo = [(0, sample, 0)]
            while todo:
                at, own, level = todo.pop()
                low, high = own.min(axis=0), own.max(axis=0)
                varied = np.flatnonzero(high > low)
                if level == depth or not len(varied):
                    nodes[at][3] = level + float(_expected_path(len(own)))
                    continue
                k = int(random.choice(varied))
                split = random.uniform(low[k], high[k])
                left = own[:, k] <= split
                nodes[at][:3] = [k, split, len(nodes)]
                todo += [(len(nodes), own[left], level + 1), (len(nodes) + 1, own[~left], level + 1)]
                nodes += [[0, 0.0, 0, 0.0], [0, 0.0, 0, 0.0]]
            columns.append(nodes)
        width = max(map(len, columns))
        flat = np.array([nodes + [[0, 0.0, 0, 0.0]] * (width - len(nodes)) for nodes in columns])
        return cls(flat[:, :, 0].astype(int), flat[:, :, 1], flat[:, :, 2].astype(int), flat[:, :, 3])

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        total = np.zeros(len(rows))
        index = np.arange(len(rows))
        for feature, split, child, length in zip(self.feature, self.split, self.child, self.length):
            node = np.zeros(len(rows), int)
            while (inner := child[node] > 0).any():
                step = child[node] + (rows[index, feature[node]] > split[node])
                node = np.where(inner, step, node)
            total += length[node]
        return total / len(self.feature)


@dataclass
class Judge:
    """``usual``: the largest value of each feature among good documents."""

    usual: np.ndarray
    forest: IsolationForest
    threshold: float

    def path_lengths(self, table: np.ndarray) -> np.ndarray:
        return self.forest.path_lengths(np.maximum(table - self.usual, 0))


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, good, grows`` and the features of every labelled document that passes the base rules.

    ``grows`` tells the two halves apart.  Conflicting labels count as the worst of them; of
    documents that share an id, all rows are returned.
    """

    def measure(batches):
        for part in blocks(batches):
            stats = rule_statistics(part.column("text"))
            passed = pa.array(~base_failed(stats))
            values = [part.column("doc_id"), *map(pa.array, np.ascontiguousarray(features(stats).T))]
            yield pa.RecordBatch.from_arrays(values, ["doc_id", *_FEATURES]).filter(passed)

    # Only numbers meet the labels, not texts.
    schema = "doc_id long, " + ", ".join(f"{n} double" for n in _FEATURES)
    measured = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema)
    known = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    return measured.join(known, "doc_id").withColumn("grows", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(2)) == 0)


def draw_tree_rows(rows: DataFrame, good: int, bad: int) -> np.ndarray:
    """Features of random ``rows``, as many as all trees take together.

    ``good`` and ``bad`` are the numbers of such rows.  An anomaly is rare, so bad rows are drawn
    less often: they make up about ``BAD_SHARE``.
    """

    def uniform(seed: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", *_FEATURES, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)

    share = max(1.0, BAD_SHARE * good) / max(bad, 1)
    drawn = rows.where(F.col("good") | (uniform(SEED + 1) < share)).orderBy(uniform(SEED + 2), *_FEATURES).limit(TREES * TREE_ROWS)
    return drawn.select(*_FEATURES).toPandas().to_numpy(float)


def fit_judge(docs: DataFrame, labels: DataFrame) -> Judge | None:
    """Half of the labelled rows grow the forest, the others calibrate the threshold.

    Without good rows in the growing half there is no judge, and only the base rules reject.
    """
    rows = settle(labelled_features(docs, labels))
    growing, held_out = rows.where("grows"), rows.where("not grows")
    largest = [F.max(F.when(F.col("good"), F.col(n))) for n in _FEATURES]
    good, bad, *usual = growing.agg(F.count_if("good"), F.count_if(~F.col("good")), *largest).first()
    if not good:
        return None
    usual = np.array(usual)
    judge = Judge(usual, IsolationForest.grow(np.maximum(draw_tree_rows(growing, good, bad) - usual, 0)), -1.0)

    def measure(batches):
        for batch in batches:
            table = np.column_stack([batch.column(n).to_numpy() for n in _FEATURES])
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(judge.path_lengths(table))], ["good", "path"])

    judge.threshold = calibrate(held_out.select("good", *_FEATURES).mapInArrow(measure, "good boolean, path double"))
    return judge


def calibrate(paths: DataFrame) -> float:
    """The path length that rejects most bad rows for the fewest good ones, from ``good, path``.

    All rows are counted; paths that differ by less than one of ``PATH_STEPS`` stay together.
    """
    counts = paths.groupBy(F.floor(F.col("path") * PATH_STEPS).alias("step")).agg(
        F.min("path").alias("low"), F.max("path").alias("high"), F.sum(F.when(F.col("good"), -GOOD_ROW_COST).otherwise(1)).alias("gain")
    )
    steps = counts.orderBy("step").collect()
    gain = np.cumsum([row["gain"] for row in steps])
    best = int(np.argmax(gain)) if len(gain) else 0
    if not len(gain) or gain[best] <= 0:
        return -1.0
    above = steps[best + 1]["low"] if best + 1 < len(steps) else steps[best]["high"]
    return float((steps[best]["high"] + above) / 2)


def judge_documents(docs: DataFrame, judge: Judge | None, keep_columns: list[str]) -> DataFrame:
    """Add the rule statistics, ``base_failed``, ``path_length`` and ``kept`` to the named columns.

    One pass without a shuffle.  A null text counts as empty and fails the base rules.
    """
    added = [*(f"{n} long" for n in COUNTS), "base_failed boolean", "path_length double", "kept boolean"]
    schema = StructType([*docs.select(*keep_columns).schema, *StructType.fromDDL(", ".join(added))])

    def measure(batches):
        for part in blocks(batches, "__text"):
            stats = rule_statistics(part.column("__text"))
            failed = base_failed(stats)
            paths = judge.path_lengths(features(stats)) if judge else np.full(len(failed), np.inf)
            verdict = ~failed & (paths > (judge.threshold if judge else 0))
            own = [part.column(i) for i in range(len(keep_columns))]
            values = [*own, *(pa.array(stats[n]) for n in COUNTS), pa.array(failed), pa.array(paths), pa.array(verdict)]
            yield pa.RecordBatch.from_arrays(values, [*keep_columns, *(a.split()[0] for a in added)])

    return docs.select(*keep_columns, F.col("text").alias("__text")).mapInArrow(measure, schema)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and the verdict for every document, one row each."""
    docs = read_table(spark, folder, "documents")
    judge = fit_judge(docs, read_table(spark, folder, "labels"))
    return judge_documents(docs, judge, ["doc_id"])


def drop_bad_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules and the forest, with their own columns."""
    judged = judge_documents(as_one_column(docs), fit_judge(docs, labels), ["row"])
    return judged.where("kept").select("row.*")
