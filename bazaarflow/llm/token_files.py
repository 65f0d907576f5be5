"""Token counts from flat token files, by a scan for separators.

A token file is one stream of 16-bit token ids.  Documents follow each other, each closed by an
end-of-document id, and there is no index.  The files are read in blocks of equal size, whatever
lies at their edges.  A vectorised search finds the separators of a block.  A document that
began in an earlier block gets its start from a prefix scan over the blocks' last separators.
"""

from __future__ import annotations

import base64
import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.llm.common import read_table, settle
from bazaarflow.llm.words import blocks
from bazaarflow.session import checkpoint_root

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 50_256
TOKEN = np.dtype("<u2")
BLOCK_BYTES = 4 << 20


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it (``file:/x`` too), and the path there."""
    if folder.startswith("file:/") and not folder.startswith("file:///"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, ranks: str | None = None) -> DataFrame:
    """Write ``docs`` as token files; returns ``file, n_bytes, place, doc_id``, a row per document.

    Each attempt of a task writes a file of its own.  Only files that the result names are
    complete; those of failed attempts are to be ignored.  Null texts have no tokens.
    """
    context = docs.sparkSession.sparkContext
    ranks = ranks or default_ranks()
    context.addFile(ranks)
    name = os.path.basename(ranks)

    def write(batches):
        encoding = load_encoding(SparkFiles.get(name))
        files, root = _open(folder)
        files.create_dir(root, recursive=True)
        file = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
        place = 0
        ids: list[pa.Array] = []
        with files.open_output_stream(f"{root}/{file}") as out:
            for part in blocks(batches):
                for text in part.column("text").to_pylist():
                    tokens = encoding.encode_ordinary(text or "")
                    tokens.append(END_OF_DOCUMENT)
                    out.write(np.array(tokens, TOKEN).tobytes())
                ids.append(part.column("doc_id"))
            size = out.tell()
        for own in ids:
            places = pa.array(np.arange(place, place + len(own)))
            place += len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file] * len(own), pa.string()), pa.array(np.full(len(own), size)), places, own], ["file", "n_bytes", "place", "doc_id"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, "file string, n_bytes long, place long, doc_id long")
    return settle(rows)


def count_tokens(files: DataFrame, folder: str, separator: int = END_OF_DOCUMENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, place, n_tokens`` for each document in the token files ``file, n_bytes``.

    ``place`` counts the documents of a file from 0.  Tokens after the last separator are a
    document too.  An empty file has none.
    """
    cuts = files.where("n_bytes > 0").select("file", "n_bytes", F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(block_bytes))).alias("start"))

    def scan(batches):
        files, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{root}/{row['file']}") as source:
                    source.seek(row["start"])
                    tokens = np.frombuffer(source.read(min(block_bytes, row["n_bytes"] - row["start"])), TOKEN)
                ends = np.flatnonzero(tokens == separator)
                if row["start"] + block_bytes >= row["n_bytes"] and tokens[-1] != separator:
                    ends = np.append(ends, len(tokens))
                ends = ends + row["start"] // TOKEN.itemsize
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(ends), pa.string()), pa.array(np.full(len(ends), row["start"])), pa.array(np.arange(len(ends))), pa.array(ends)],
                    ["file", "start", "k", "end"],
                )

    blocks_ = cuts.repartition("file", "start").mapInArrow(scan, "file string, start long, k long, end long")
    found = settle(blocks_)
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.groupBy("file", "start").agg(F.max("end").alias("last"), F.count("*").alias("n"))
    stitched = stitched.select("file", "start", F.max("last").over(before).alias("last"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = F.lag("end").over(Window.partitionBy("file", "start").orderBy("k"))
    previous = F.coalesce("inside", "last", F.lit(-1))
    return found.withColumn("inside", inside).join(stitched, ["file", "start"]).select(
        "file", (F.col("earlier") + F.col("k")).alias("place"), (F.col("end") - previous - 1).alias("n_tokens")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens`` of every document, counted in token files written for the purpose."""
    scratch = f"{checkpoint_root(spark)}/token_files_{uuid.uuid4().hex}"
    written = write_token_files(read_table(spark, folder, "documents"), scratch)
    counts = settle(count_tokens(written.select("file", "n_bytes").distinct(), scratch))
    files, root = _open(scratch)
    files.delete_dir(root)
    return written.join(counts, ["file", "place"]).select("doc_id", "n_tokens")
