"""Mixing sources to target weights by systematic sampling.

Each source has a target size.  Its documents stand in a line, each as long as the number of
copies expected of it (target over size of the source), and the line is shifted by one random
offset.  A document is emitted once for every whole number that its stretch crosses, so every
document is taken its expected number of times, rounded up or down, and the source's total
comes close to its target.  Documents are lined up by size, the longest first, which keeps that
total steady.

The line is a prefix sum over all documents of a source.  To compute it without bringing a
source into one task, the line is cut into segments by size class and id hash; segments are
counted, their counts are summed, and rows are numbered inside segments only.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.llm.common import read_table, settle

WEIGHTS = (5, 2, 1)  # given to the sources in turn, in the order of their names, null last
MAX_COPIES = 3
SEGMENT_ROWS = 1_000_000  # the largest share of the rows that is numbered in one task
SEED = 20_240_601


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Share the sum of all sizes by weight; no target exceeds ``max_copies`` times its size.

    What a capped source leaves is shared among the others by weight, until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, Fraction] = {}
    open_, left = set(names), Fraction(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > max_copies * sizes[s]}
        if not full:
            targets |= {s: left * weight[s] / total for s in open_}
            break
        targets |= {s: Fraction(max_copies * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return {s: float(t) for s, t in targets.items()}


def sample_copies(docs: DataFrame, carry: bool = False, targets_of=source_targets, seed: int = SEED) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` of every document, and with ``carry``
    its own columns as the struct ``row``.

    Empty and null texts have size 0; they take a place in the line, as other documents do.
    Rows that agree in id, size and text are interchangeable.  The result depends on the rows
    and ``seed`` only.  The sources' names and sizes, one row each, go through the driver.
    """
    sized = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"),  # not null, for joins
        word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("text_hash"),
        *([F.struct("*").alias("row")] if carry else []),
    )
    sized = sized if carry else settle(sized)
    totals = sized.groupBy("name").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes = {r["name"][1:] if r["name"] else None: r["size"] for r in totals}
    rates = [
        ("" if name is None else "=" + name, sizes[name], target, target / sizes[name] if sizes[name] else 0.0)
        for name, target in targets_of(sizes).items()
    ]
    sources = sized.sparkSession.createDataFrame(rates, "name string, source_size long, target double, rate double")
    parts = max(16, -(-sum(r["rows"] for r in totals) // SEGMENT_ROWS))
    placed = sized.withColumns(
        {"level": F.floor(4 * F.log2(F.col("size") + 1)), "part": F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(parts))}
    )
    segment = ["name", "level", "part"]
    before = Window.partitionBy("name").orderBy(F.desc("level"), "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*segment).count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    starts = starts.drop("count").join(F.broadcast(sources), "name")
    inside = Window.partitionBy(*segment).orderBy(F.desc("size"), "doc_id", "text_hash")
    line = placed.withColumn("place", F.row_number().over(inside)).join(starts, segment)
    offset = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    end = F.floor(F.col("rate") * (F.col("start") + F.col("place")) + offset)
    begin = F.floor(F.col("rate") * (F.col("start") + F.col("place") - 1) + offset)
    kept = ["doc_id", "size", "source_size", "target", *(["row"] if carry else [])]
    return line.select(*kept, (end - begin).alias("copies"))


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    copies = sample_copies(read_table(spark, folder, "documents"))
    return copies.withColumn("taken", F.col("copies") * F.col("size"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with their own columns."""
    taken = sample_copies(docs, carry=True).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
