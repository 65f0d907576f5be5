"""Vector code compression: a vector becomes one small number for each of its parts.

Each part of a vector is replaced by the nearest entry of that part's codebook.  Entries are found
by slicing and intersecting bitmasks.  For each dimension the entries' coordinates are sorted, and
each place in that order keeps a 64-bit mask of all entries before it.  A part's distance to the
entry it had before is its first radius: a nearer entry differs by no more than this in any
dimension.  In each dimension these entries are one range of the order, whose mask comes from the
masks at its two ends, and the intersection over all dimensions leaves few candidates.  Their
distances decide, so the result is exact.

Codebooks are fitted by repeated assignment.  Tasks add up their parts by entry, Spark sums that,
and only the codebooks pass through the driver.  Whole numbers keep every step exact, so the
codebooks don't depend on how the rows are dealt.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.common import read_table, settle
from bazaarflow.llm.vectors import matrix, scaled_floor, usable_vectors

SCALE = 4096
PARTS = 8
ENTRIES = 16  # at most 64, the bits of a mask
ROUNDS = 6


class EntryIndex:
    """Finds the nearest of up to 64 entries for many points at once."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def _distance(self, points: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(axis=1)

    def candidates(self, points: np.ndarray, guess: np.ndarray) -> np.ndarray:
        """A mask for each point of the entries that may be as near as its ``guess``."""
        radius = np.ceil(np.sqrt(self._distance(points, guess).astype(float))).astype(np.int64) + 1
        masks = np.full(len(points), ~np.uint64(0))
        for axis in range(points.shape[1]):
            own = points[:, axis]
            start = np.searchsorted(self.sorted[:, axis], own - radius, "left")
            stop = np.searchsorted(self.sorted[:, axis], own + radius, "right")
            masks &= self.before[stop, axis] ^ self.before[start, axis]
        return masks

    def nearest(self, points: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, of several the first, and its squared distance."""
        masks = self.candidates(points, guess)
        best, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(masks >> np.uint64(entry) & np.uint64(1))
            distance = self._distance(points[rows], np.full(len(rows), entry))
            nearer = distance < least[rows]
            best[rows[nearer]], least[rows[nearer]] = entry, distance[nearer]
        return best, least


def _first_guess(entries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The entry that is nearest by the sum of its coordinates."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], points.sum(axis=1)
    after = np.clip(np.searchsorted(sums, own), 1, max(len(sums) - 1, 1))
    after = np.minimum(after, len(sums) - 1)
    before = np.maximum(after - 1, 0)
    return order[np.where(own - sums[before] <= sums[after] - own, before, after)]


def assign(codebooks: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of every part of every vector, and the squared distances, one column per part."""
    ends = np.cumsum([book.shape[1] for book in codebooks])
    found = []
    for book, end in zip(codebooks, ends):
        part = x[:, end - book.shape[1] : end]
        found.append(EntryIndex(book).nearest(part, _first_guess(book, part)))
    return np.stack([entry for entry, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def _first_codebooks(vectors: DataFrame, parts: int, entries: int) -> list[np.ndarray]:
    """The parts of the vectors with the smallest ids."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).select("x").collect()
    if not first:
        return []
    x = np.array([row["x"] for row in first], np.int64)
    return np.array_split(x, parts, axis=1)


def _update(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Move each entry to the mean, rounded down, of the parts assigned to it."""

    def add(batches):
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        sums = [np.zeros(book.shape, np.int64) for book in codebooks]
        for rows in batches:
            if rows.num_rows:
                x = matrix(rows.column("x"))
                codes, _ = assign(codebooks, x)
                start = 0
                for k, book in enumerate(codebooks):
                    np.add.at(sums[k], codes[:, k], x[:, start : start + book.shape[1]])
                    counts[k] += np.bincount(codes[:, k], minlength=len(book))
                    start += book.shape[1]
        for k, (count, total) in enumerate(zip(counts, sums)):
            used = np.flatnonzero(count)
            columns = [np.full(len(used), k), used, count[used]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(list(total[used]), pa.list_(pa.int64()))], ["part", "entry", "count", "sums"])

    found = vectors.select("x").mapInArrow(add, "part long, entry long, count long, sums array<long>")
    totals = found.select("part", "entry", "count", F.posexplode("sums").alias("place", "total")).groupBy("part", "entry", "place")
    moved = [book.copy() for book in codebooks]
    for row in totals.agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect():
        moved[row["part"]][row["entry"], row["place"]] = row["total"] // row["count"]
    return moved


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook for each part of the whole-number vectors ``vec_id, x``; none without rows.

    They start as the parts of the vectors with the smallest ids.  An entry that no part is
    nearest to stays.  A length that ``parts`` doesn't divide makes the first parts longer by one.
    """
    codebooks = _first_codebooks(vectors, parts, entries)
    for _ in range(rounds if codebooks else 0):
        codebooks = _update(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vec_id, label, code, error``: two hex digits for each part, and the squared distance
    between a vector and what its code stands for."""

    def look_up(batches):
        for rows in batches:
            if rows.num_rows:
                codes, distances = assign(codebooks, matrix(rows.column("x")))
                text = [own.tobytes().hex() for own in codes.astype(np.uint8)]
                columns = [rows.column("vec_id"), rows.column("label"), pa.array(text, pa.string()), pa.array(distances.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return vectors.select("vec_id", "label", "x").mapInArrow(look_up, "vec_id long, label string, code string, error long")


def decode(code: str, codebooks: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(codebooks, bytes.fromhex(code))])


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def compress_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for each row of ``vec_id,
    embedding, label`` with a usable vector.

    ``label_error`` adds up the errors of all rows with the same label; null labels are one group.
    Rows that share an id are coded one by one.  Without usable vectors the result is empty.
    """
    vectors = usable_vectors(rows).select(F.col("vec_id").cast("long"), F.col("label").cast("string"), scaled_floor("embedding", SCALE).alias("x"))
    codebooks = fit_codebooks(vectors)
    coded = settle(encode(vectors, codebooks)).withColumn("label", F.coalesce(F.concat(F.lit("="), "label"), F.lit("")))  # not null, for the join
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = F.lit(codebook_digest(codebooks))
    return coded.join(totals, "label").select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The codes of all usable embeddings."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
