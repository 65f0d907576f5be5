"""Document fingerprints: invertible Bloom lookup sketches of a text's paragraphs.

A text is cut into short pieces at its line feeds and after words with certain endings, so the
cuts fall into step again after an edit, and every distinct piece has a 64-bit digest.  A digest goes into one cell of each of three tables;
a cell holds a count, the exclusive or of its digests and a sum of their check values.  Sketches subtract cell by cell:
what two versions share cancels out.  A cell that is left with one digest gives it away;
taking it out of its other cells uncovers more, until all differing digests are recovered.
If some remain, the sketch was too small, and those documents are compared again with a
larger one.

All of it is SQL expressions.  Cells are rows, and empty cells are never stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.llm.common import read_table, settle

TABLES = 3
CELL_BITS = 12  # cells per table when versions are compared, as a power of two
MAX_CELL_BITS = 21  # three tables use up the digest's bits
PRINT_BITS = 2  # cells per table in the printed fingerprint
SWEEPS = 3
RECOVERED = -1  # number of the table that holds recovered digests
# A piece ends with its line, or with a word that ends in two of these letters or digits, about
# every tenth one.  In other scripts it ends with the clause.  Looking behind is slow, so a space is
# asked for first.
PIECE_END = r"\n|(?=\s)(?<=[a-m0-4][hkmpyxs37]|[^\x00-\x7F][,.;:!?]|[\u3002\u0964\u061F])\s+"


def piece_digests(text: Column) -> Column:
    """The distinct digests of a text's pieces; none for null, empty and blank texts."""
    pieces = F.filter(F.split(text, PIECE_END), lambda piece: F.ltrim(piece, F.lit(" \t\n\x0b\f\r")) != "")
    digests = F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))
    return F.coalesce(digests, F.array().cast("array<bigint>"))


def _cell(digest: Column, table: int, bits: int) -> Column:
    """The cell of a digest: a different range of its bits for each table."""
    return F.shiftrightunsigned(digest, MAX_CELL_BITS * table).bitwiseAND(F.lit((1 << bits) - 1))


def fingerprint(text: Column, digests: Column) -> Column:
    """The sketch at its smallest size, as hexadecimal text, after a hash of the whole text."""

    def content(table: int, cell: int) -> Column:
        own = F.filter(digests, lambda d: _cell(d, table, PRINT_BITS) == cell)
        return F.lpad(F.hex(F.aggregate(own, F.lit(0).cast("long"), lambda total, d: total.bitwiseXOR(d))), 16, "0")

    cells = [content(table, cell) for table in range(TABLES) for cell in range(1 << PRINT_BITS)]
    return F.lower(F.concat(F.lpad(F.hex(F.xxhash64(text)), 16, "0"), F.lpad(F.hex(F.size(digests)), 8, "0"), *cells))


def _bucket(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` (one less than a power of two) are at most ``key``."""
    table = F.array(*(F.lit(b).cast("long") for b in bounds))
    steps = [(len(bounds) + 1) >> k for k in range(1, (len(bounds) + 1).bit_length())]
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at)
    )


def with_next(docs: DataFrame) -> DataFrame:
    """``bucket, place, doc_id, text, digests, next_text, next_digests``: each document with the
    one after it in descending order of ``doc_id``; after the last comes the first.

    Null ids stand last; rows that share an id are ordered by their text's hash.  Ranges of ids
    are handled apart, and the first row of each range is also sent to the range before it.
    """
    spark = docs.sparkSession
    wanted = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = (1 << wanted.bit_length()) - 1
    at = [k / (count + 1) for k in range(1, count + 1)]
    bounds = docs.agg(F.percentile_approx("doc_id", at, 4 * count)).first()[0] or [0] * count
    ids = docs.select("doc_id", F.coalesce(_bucket(F.col("doc_id"), bounds), F.lit(-1)).alias("bucket"))
    ids = ids.withColumn("bucket", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("bucket")))
    heads = [(r["bucket"], r["head"]) for r in ids.groupBy("bucket").agg(F.max("doc_id").alias("head")).orderBy("bucket").collect()]
    # One row for each range: its first id, and the range that this id follows.
    follows = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    firsts = F.broadcast(spark.createDataFrame(follows, "head long, also int"))

    rows = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.when(F.col("doc_id").isNull(), -1).otherwise(_bucket(F.col("doc_id"), bounds)).alias("own"),
    ).withColumn("digests", piece_digests(F.col("text")))
    places = F.array(F.struct(F.col("own").alias("bucket"), F.lit(False).alias("guest")), F.struct(F.col("also").alias("bucket"), F.lit(True).alias("guest")))
    sent = rows.join(firsts, F.col("doc_id").eqNullSafe(F.col("head")), "left").select(
        "doc_id", "text", "digests", F.explode(places).alias("to")
    )
    sent = sent.select("doc_id", "text", "digests", "to.bucket", "to.guest").where("bucket is not null")
    # Cells take far more memory than the texts they come from, so a task gets only two ranges.
    sent = sent.repartitionById((count + 1) // 2, "bucket")
    order = Window.partitionBy("bucket").orderBy("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return sent.select(
        "bucket",
        F.row_number().over(order).alias("place"),
        "guest",
        "doc_id",
        "text",
        "digests",
        F.lead("text").over(order).alias("next_text"),
        F.lead("digests").over(order).alias("next_digests"),
    ).where("not guest").drop("guest")


def sketch_difference(versions: DataFrame, keys: list[str], bits: int = CELL_BITS) -> DataFrame:
    """Subtract and peel: ``keys, only_old, only_new, stuck`` for rows with ``old`` and ``new``
    digests.  ``only_old`` and ``only_new`` are the recovered digests, in no order; a row whose
    versions agree may be missing.  ``stuck`` counts cells that could not be peeled; above 0,
    use more ``bits``.

    Grouping starts with the first key.  If the rows are partitioned by it, nothing moves.
    """

    both = versions.select(*keys, F.size("old").alias("__old"), F.posexplode(F.concat("old", "new")).alias("__at", "digest"))
    digests = both.select(*keys, "digest", F.when(F.col("__at") < F.col("__old"), 1).otherwise(-1).alias("sign"))
    places = F.array(*(F.struct(F.lit(t).alias("table"), _cell(F.col("digest"), t, bits).alias("cell")) for t in range(TABLES)))
    check = F.col("sign") * F.hash("digest").cast("long")
    placed = digests.select(*keys, "sign", "digest", F.explode(places).alias("at")).select(*keys, "at.*", "sign", "digest", check.alias("check"))
    totals = [F.sum("sign").alias("sign"), F.bit_xor("digest").alias("digest"), F.sum("check").alias("check")]
    cells = placed.groupBy(*keys, "table", "cell").agg(*totals)
    filled = "sign != 0 or digest != 0"
    for step in range(SWEEPS * TABLES):
        table = step % TABLES
        # A digest that is alone in its cell agrees with the cell's check value.
        alone = (F.col("table") == table) & (F.abs("sign") == 1) & (F.col("check") == check)

        def row(*values: Column) -> Column:
            return F.struct(*(v.cast("long").alias(n) for v, n in zip(values, ("table", "cell", "sign", "digest", "check"))))

        taken = [
            row(F.lit(t), _cell(F.col("digest"), t, bits), -F.col("sign"), F.col("digest"), -F.col("check")) for t in range(TABLES) if t != table
        ]
        # A recovered digest moves to a cell of its own in a further table.
        found = row(F.lit(RECOVERED), F.col("digest"), F.col("sign"), F.col("digest"), F.col("check"))
        same = row(*(F.col(n) for n in ("table", "cell", "sign", "digest", "check")))
        moved = cells.where(filled).select(*keys, F.explode(F.when(alone, F.array(found, *taken)).otherwise(F.array(same))).alias("r"))
        cells = moved.select(*keys, "r.*").groupBy(*keys, "table", "cell").agg(*totals)
    recovered = F.col("table") == RECOVERED
    return cells.where(filled).groupBy(*keys).agg(
        F.collect_list(F.when(recovered & (F.col("sign") == 1), F.col("digest"))).alias("only_old"),
        F.collect_list(F.when(recovered & (F.col("sign") == -1), F.col("digest"))).alias("only_new"),
        F.count_if(~recovered).alias("stuck"),
    )


def compare_with_next(docs: DataFrame, bits: int = CELL_BITS) -> DataFrame:
    """Fingerprints of every text and of an edited one, and their likeness.

    The edited text has the last half of its code points replaced by the start of the next
    document.  Likeness is the share of common pieces among all pieces of two texts; two
    texts without pieces are alike.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = with_next(docs).withColumn("edited", edited).withColumn("edited_digests", piece_digests(F.col("edited")))
    pair = F.explode(F.array(F.struct(F.lit(0).alias("pair"), F.col("edited_digests").alias("new")), F.struct(F.lit(1).alias("pair"), F.col("next_digests").alias("new"))))
    versions = rows.select("bucket", "place", F.col("digests").alias("old"), pair.alias("p")).select("bucket", "place", "old", "p.*")
    changes = sketch_difference(versions, ["bucket", "place", "pair"], bits)
    changes = changes.groupBy("bucket", "place").agg(
        *(F.sum(F.when(F.col("pair") == k, F.size("only_old") + F.size("only_new"))).alias(name) for k, name in enumerate(("edited_change", "next_change"))),
        F.sum("stuck").alias("stuck"),
    )

    # Texts end here; only short columns move to the join.
    described = rows.select(
        "bucket",
        "place",
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text"), F.col("digests")).alias("fingerprint"),
        fingerprint(F.col("edited"), F.col("edited_digests")).alias("edited_fingerprint"),
        (F.size("digests") + F.size("edited_digests")).alias("edited_total"),
        (F.size("digests") + F.size("next_digests")).alias("next_total"),
    )

    def likeness(total: str, change: str) -> Column:
        change = F.coalesce(change, F.lit(0))
        return F.when(F.col(total) == 0, 1.0).otherwise((F.col(total) - change) / (F.col(total) + change))

    return described.join(changes, ["bucket", "place"], "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("edited_total", "edited_change").alias("near_edited"),
        likeness("next_total", "next_change").alias("near_next"),
        F.coalesce("stuck", F.lit(0)).alias("stuck"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents; while a sketch is too small, all are made again larger."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    bits = CELL_BITS
    result = settle(compare_with_next(docs, bits))
    while bits < MAX_CELL_BITS and not result.where("stuck > 0").isEmpty():
        bits = min(bits + 3, MAX_CELL_BITS)
        result = settle(compare_with_next(docs, bits))
    # The rows are short, so the many small parts are joined again.
    return result.drop("stuck").coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
