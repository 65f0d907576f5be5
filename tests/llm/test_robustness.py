"""Crafted words, deep conversations and clashing columns; all rows are made up for the tests."""

import importlib
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaarflow.llm import chat_format, importance_resampling, ngram_join, piece_matching, quality_rules, shard_placement, version_sketch
from bazaarflow.llm.words import find_words, span_hashes, text_bytes

CLASHING = ["kept", "n_words", "log_weight", "draw_key", "slot", "shard", "row", "copies", "size", "label", "a b"]


def crafted_pair() -> tuple[str, str]:
    """Two words of 2,048 letters that collide under any polynomial hash modulo 2^64."""
    word, other = "a", "b"
    for _ in range(11):
        word, other = word + other, other + word
    return word, other


def test_crafted_words_stay_apart(spark):
    words = [*crafted_pair(), crafted_pair()[0], "a", "b", "ab", "ba"]
    data, bounds = text_bytes(pa.array(words))
    found = find_words(data, bounds)
    hashes = span_hashes(data, found.begin, found.end)
    assert len(np.unique(hashes)) == 6 and hashes[0] == hashes[2]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in ngram_join.group_documents(docs).collect()}
    assert groups == {k: 0 if k == 2 else k for k in range(7)}
    assert piece_matching.encode_documents(docs).where("not restored").isEmpty()


def test_storage_of_a_long_conversation_grows_with_its_turns(spark):
    sizes = []
    for count in (64, 256):
        turns = spark.createDataFrame([(1, k, "user", f"t{k}") for k in range(count)], "conv_id long, turn int, role string, text string")
        leaves, rounds = chat_format.last_replies(chat_format.link_turns(turns))
        sizes.append(sum(r.count() for r in rounds))
        assert all(kind in ("bigint", "int", "double") for r in rounds for _, kind in r.dtypes)
        path = chat_format.path_steps(leaves, rounds).orderBy("place").select("node").collect()
        assert [r.node for r in path] == list(range(1, count + 1))
    assert sizes[1] < 6 * sizes[0]  # turns times the logarithm of their number


@pytest.fixture(scope="module")
def clashing(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    return docs.withColumns({name: F.lit(f"own {name}") for name in CLASHING})


def test_columns_of_the_documents_survive(spark, small_dir, clashing):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    plain = clashing.drop(*CLASHING)
    for operator in (quality_rules.drop_bad_documents, importance_resampling.keep_resampled):
        kept = operator(clashing, labels)
        assert kept.columns == clashing.columns
        assert sorted(kept.select("doc_id").collect()) == sorted(operator(plain, labels).select("doc_id").collect())
        assert kept.where(" or ".join(f"`{name}` != 'own {name}'" for name in CLASHING)).isEmpty()
    placed = shard_placement.place_documents(clashing, ["x", "y", "z"])
    assert placed.columns == ["slot", "shard", "row"] and placed.select("row.*").columns == clashing.columns
    assert placed.count() == clashing.count()


def test_pipeline_over_clashing_and_missing_documents(spark, small_dir, clashing, tmp_path):
    pipeline = importlib.import_module("corpus_pipeline")
    os.symlink(f"{small_dir}/labels.parquet", tmp_path / "labels.parquet")
    clashing.write.parquet(str(tmp_path / "documents.parquet"))
    tokens = pipeline.run(spark, str(tmp_path))
    kept = tokens.select("doc_id").distinct().count()
    assert 0 < kept < clashing.count() and tokens.where("not restored or n_tokens = 0").isEmpty()
    assert [name for name, _ in pipeline.STAGES] == ["quality_rules", "quality_classifier", "near_duplicates", "source_mix", "tokens"]

    empty = tmp_path / "empty"
    clashing.limit(0).write.parquet(str(empty / "documents.parquet"))
    os.symlink(f"{small_dir}/labels.parquet", empty / "labels.parquet")
    assert pipeline.run(spark, str(empty)).isEmpty()


@pytest.mark.parametrize("place", [0, 3, 1000, 1999])
def test_one_added_word_leaves_texts_alike_wherever_it_falls(spark, place):
    draw = np.random.default_rng(8)
    words = [f"w{k}" for k in draw.integers(0, 100_000, 2000)]
    edited = [*words[:place], "added", *words[place:]]
    docs = spark.createDataFrame([(2, " ".join(words)), (1, " ".join(edited))], "doc_id long, text string")
    assert all(0.9 < r.near_next < 1 for r in version_sketch.compare_with_next(docs).collect())


def test_likeness_is_the_share_of_common_pieces(spark):
    lines = [f"line {k}a" for k in range(30)]
    texts = ["\n".join(lines[a:b]) for a, b in ((0, 20), (5, 25), (25, 30), (0, 0), (0, 0))]
    docs = spark.createDataFrame([(9 - k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    got = [r.near_next for r in version_sketch.compare_with_next(docs).orderBy(F.desc("doc_id")).collect()]
    assert got == pytest.approx([15 / 25, 0, 0, 1, 0])


def test_sketches_are_compared_in_small_even_partitions(spark):
    ids = spark.range(6400).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    rows = version_sketch.with_next(ids)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(sizes) == 6400 and max(sizes) < 6400 / (4 * shuffle_partitions)


def test_each_document_meets_the_next_one_also_without_ids_or_texts(spark):
    ids = [None, None, *range(40), 7, 7, -3, 2**62]
    rows = [(k, None if k == 5 else f"text {i}") for i, k in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = version_sketch.with_next(docs).collect()
    after = {}
    for r in got:
        after.setdefault(r.doc_id, []).append((r.text, r.next_text))
    assert sorted(t for pairs in after.values() for t, _ in pairs) == sorted(t or "" for _, t in rows)
    assert sorted(n for pairs in after.values() for _, n in pairs) == sorted(t or "" for _, t in rows)
    texts = dict(rows)
    assert after[30] == [(texts[30], texts[29])] and after[2**62] == [(texts[2**62], texts[39])]


def test_memory_of_encoding_does_not_grow_with_the_batch():
    draw = np.random.default_rng(4)
    texts = [" ".join(f"w{k}" for k in draw.integers(0, 5000, 2000)) for _ in range(800)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    vocabulary = piece_matching.load_vocabulary(piece_matching.default_model())
    tracemalloc.start()
    rows = sum(part.num_rows for part in piece_matching.encode_batches([batch], vocabulary))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts) and peak < 200 << 20
