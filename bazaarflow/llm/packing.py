"""Packing documents into sequences of equal length: concatenate and cut.

All documents stand in one line, each closed by an end id, and the line is cut every ``WINDOW``
ids.  Only the last sequence can be short.  Where a document stands follows from two prefix sums:
each task adds up the ids before a document in its own partition, and one row per partition then
tells how many ids all partitions before it hold.  A document that a cut crosses has one piece in
each sequence; a piece's row says where it lies on both sides.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.llm.common import read_table, settle
from bazaarflow.llm.token_files import default_ranks, load_encoding
from bazaarflow.llm.words import blocks

WINDOW = 2048
END_ID = 1
STORED = np.dtype("<u2")  # enough for the ids of a vocabulary of up to 65,536 entries
PIECE_ID = np.dtype("<u4")


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Rows of ``sizes`` entries each, as one binary column over ``data``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def token_line(docs: DataFrame, ranks: str | None = None, end_id: int = END_ID) -> DataFrame:
    """``part, before, doc_id, ids``: each document's ids, and how many ids of its partition
    come before it.

    A null text is empty and has the end id only.  Text that spells a control token is text.
    """
    ranks = ranks or default_ranks()
    docs.sparkSession.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    def encode(batches):
        encoding = load_encoding(SparkFiles.get(name))
        if encoding.max_token_value > np.iinfo(STORED).max:
            raise ValueError(f"{name} has ids above {np.iinfo(STORED).max}")
        part, total = TaskContext.get().partitionId(), 0
        for rows in blocks(batches):
            own = [np.array([*encoding.encode_ordinary(text or ""), end_id], STORED) for text in rows.column("text").to_pylist()]
            sizes = np.array([len(ids) for ids in own])
            ends = total + np.cumsum(sizes)
            total = int(ends[-1])
            columns = [pa.array(np.full(len(own), part)), pa.array(ends - sizes), rows.column("doc_id"), _binary(np.concatenate(own), sizes).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "before", "doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "part long, before long, doc_id long, ids binary")


def pack_documents(docs: DataFrame, window: int = WINDOW, ranks: str | None = None, end_id: int = END_ID) -> DataFrame:
    """The pieces of all ``docs``: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``start`` is the piece's place in its document of ``doc_tokens`` ids, ``offset`` that in its
    sequence.  ``ids`` holds the ids as unsigned 32-bit little-endian numbers.  Rows that share a
    ``doc_id`` are packed one by one; no documents give no pieces.
    """
    line = settle(token_line(docs, ranks, end_id))
    totals = line.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / STORED.itemsize).cast("long").alias("total"))
    # One row for each task of the first pass, so this window and the broadcast stay small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = line.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("before")).alias("at"), "ids")

    def cut(batches):
        for rows in blocks(batches, "ids"):
            column = rows.column("ids")
            ids = np.concatenate([np.frombuffer(own.as_buffer(), STORED) for own in column]).astype(PIECE_ID)
            sizes = np.array([own.as_buffer().size for own in column]) // STORED.itemsize
            at = rows.column("at").to_numpy()
            first = at // window
            pieces = (at + sizes - 1) // window - first + 1
            doc = np.repeat(np.arange(len(sizes)), pieces)
            sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(at[doc], sequence * window)
            length = np.minimum((at + sizes)[doc], (sequence + 1) * window) - begin
            columns = [begin - at[doc], length, sizes[doc], sequence, begin - sequence * window]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), *map(pa.array, columns), _binary(ids, length).cast(pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return placed.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """``sequence_id, length, ids``: the sequences to train on, each put together from its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda total, piece: F.concat(total, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), ids.alias("ids"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents, each with a checksum in place of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
