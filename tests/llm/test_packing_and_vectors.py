"""Packing, whitening and vector codes against brute force, over small rows made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarflow.llm import packing, vector_codes, whitening
from bazaarflow.llm.token_files import default_ranks, load_encoding

TEXTS = [None, "", " ", "one", "É ü 中文 \U0001f600 ﬁ <|endoftext|>", "again and again " * 900, "again and again " * 900, "two words", "w" * 3000]
DOCS = "doc_id long, text string, start string, part string"
VECTORS = "vec_id long, embedding array<double>, label string, x string, n string, code string"


@pytest.mark.parametrize("window", [7, 2048])
def test_packed_ids_are_those_of_the_texts(spark, window):
    rows = [(k if k % 4 else None, text, "a", "b") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    pieces = packing.pack_documents(docs, window).cache()
    sequences = packing.join_pieces(pieces).collect()
    total = sum(s["length"] for s in sequences)
    assert sorted(s["length"] for s in sequences if s["length"] < window) == ([total % window] if total % window else [])
    assert {s["sequence_id"] for s in sequences} == set(range(-(-total // window)))

    # Read back in order, the sequences are the documents one after another.
    line = np.concatenate([np.frombuffer(s["ids"], "<u4") for s in sorted(sequences, key=lambda s: s["sequence_id"])])
    encoding = load_encoding(default_ranks())
    read, own = [], []
    for token in line.tolist():
        if token == packing.END_ID:
            read.append(encoding.decode(own))
            own = []
        else:
            own.append(token)
    assert not own and sorted(read) == sorted(text or "" for text in TEXTS)

    spans = defaultdict(list)
    for p in pieces.collect():
        assert p.offset + p.length <= window and len(p.ids) == 4 * p.length
        spans[p.sequence_id].append((p.offset, p.length))
    for own in spans.values():
        ends = [0] + [offset + length for offset, length in sorted(own)]
        assert [offset for offset, _ in sorted(own)] == ends[:-1]


def test_nothing_gives_nothing(spark):
    assert packing.pack_documents(spark.createDataFrame([], DOCS)).isEmpty()
    none = spark.createDataFrame([], VECTORS)
    assert whitening.whiten(none).isEmpty() and vector_codes.compress_vectors(none).isEmpty()


def vector_rows(size: int, count: int, seed: int = 5) -> list[tuple]:
    draw = np.random.default_rng(seed)
    vectors = draw.normal(size=(count, size)) * np.linspace(2, 0.3, size)
    rows = [(k, v.tolist(), None if k % 7 == 0 else f"l{k % 3}", "x", "n", "c") for k, v in enumerate(vectors)]
    bad = [None, [], [None] * size, [float("nan")] * size, [*vectors[0][1:].tolist(), float("-inf")]]
    return rows + rows[:9] + [(1000 + k, v, "l1", "x", "n", "c") for k, v in enumerate(bad)] + [(None, rows[3][1], None, "x", "n", "c")]


def usable(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[1] and all(x is not None and np.isfinite(x) for x in row[1])]


def test_whitened_vectors_match_a_full_decomposition(spark):
    rows = vector_rows(12, 150)
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(4)).collect()
    rows = usable(rows)
    assert len(got) == 4 * len(rows)
    x = np.floor(256 * np.array([row[1] for row in rows])).astype(int)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    n, sums, total = len(fit), fit.sum(axis=0), values.sum()
    by_id = {row[0]: v for row, v in zip(rows, x)}
    for k in range(1, 5):
        own = [r for r in got if r.component == k]
        want = np.array([(by_id[r.vec_id] - sums / n) @ vectors[:, -k] / np.sqrt(values[-k]) for r in own])
        found = np.array([r.whitened for r in own])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-9
        assert all(abs(r.explained - values[-k] / total) < 1e-12 and r.identity_error < 1e-9 and r.n == n for r in own)
        assert all(r.deviation == ((n * by_id[r.vec_id] - sums) ** 2).sum() for r in own)


def test_copies_of_one_vector_have_no_whitened_values(spark):
    rows = [(k, [1.0, -2.0, 0.5], "a", "x", "n", "c") for k in range(5)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(got) == 15 and all((r.n, r.deviation, r.whitened, r.explained) == (1, 0, None, 0) for r in got)


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 1, 0], [3, 3 - 1e-9, 2, 1, 1, 1], [4, 0, 0, 0, 0, 0], [1, 1, 1, 1, 1, 1], [8, 7, 6, 5, 4, 3]])
def test_components_are_numbered_by_falling_eigenvalue(values):
    turned, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(6, 6)))
    symmetric = turned * np.array(values, float) @ turned.T
    found, vectors = whitening.leading_components((symmetric + symmetric.T) / 2, 4)
    assert np.allclose(found, values[:4], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12) and np.allclose(symmetric @ vectors, vectors * found, atol=1e-12)


def test_candidates_hold_the_nearest_entry_and_are_few():
    draw = np.random.default_rng(4)
    entries = draw.integers(-50, 50, size=(64, 3))
    entries[40] = entries[7]  # a tie goes to the first
    points = np.concatenate([draw.integers(-60, 60, size=(500, 3)), entries])
    index = vector_codes.EntryIndex(entries)
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    for guess in (np.zeros(len(points), int), vector_codes._first_guess(entries, points)):
        found, distance = index.nearest(points, guess)
        assert (found == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
    masks = index.candidates(points, distances.argmin(axis=1))
    assert np.mean([int(mask).bit_count() for mask in masks]) < 8


@pytest.mark.parametrize("size, count", [(16, 120), (11, 90), (8, 5)])
def test_codes_match_plain_clustering(spark, size, count):
    rows = vector_rows(size, count)
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(3)).collect()
    rows = usable(rows)
    x = np.floor(4096 * np.array([row[1] for row in rows])).astype(int)
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, x[i].tolist()))[:16]
    books = np.array_split(x[first], 8, axis=1)
    parts = np.array_split(x, 8, axis=1)
    for step in range(7):
        distances = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(parts, books)]
        codes = [own.argmin(axis=1) for own in distances]
        if step < 6:
            books = [np.array([part[code == k].sum(axis=0) // (code == k).sum() if (code == k).any() else book[k] for k in range(len(book))]) for part, book, code in zip(parts, books, codes)]
    errors = sum(own.min(axis=1) for own in distances)
    digest = hashlib.sha256(",".join(str(v) for book in books for v in book.ravel()).encode()).hexdigest()
    by_label = defaultdict(int)
    for row, error in zip(rows, errors):
        by_label[row[2]] += int(error)
    want = [(row[0], "".join(f"{own[i]:02x}" for own in codes), int(errors[i]), by_label[row[2]], digest) for i, row in enumerate(rows)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    code, error = got[0].code, got[0].error
    assert any(((vector_codes.decode(code, books) - v) ** 2).sum() == error for v in x)


def test_job_columns(spark, small_dir):
    pieces = packing.document_pieces(spark, small_dir)
    assert pieces.columns == ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert pieces.where("start = 0").select("doc_id").exceptAll(docs.select(F.col("doc_id").cast("long"))).isEmpty()
