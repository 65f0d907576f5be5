"""Tokenised output against the tokenizers' own libraries."""

import uuid

import pyarrow as pa
import sentencepiece

from bazaarflow.llm import piece_matching, token_files
from bazaarflow.session import checkpoint_root
from tests.llm.test_text_operators import odd_texts


def test_pieces_equal_the_librarys(spark):
    texts = [*odd_texts(), "a" * 3000, "=" * 777, "    " * 33 + "x", "http://a.example/b?c=1" * 9, "中文字符" * 50, "é́ \r\n"]
    model = sentencepiece.SentencePieceProcessor(model_file=piece_matching.default_model())
    vocabulary = piece_matching.Vocabulary(piece_matching.default_model())
    for _ in range(2):  # the second time from remembered words
        tokens = piece_matching.encode(pa.array(texts), vocabulary)
        assert tokens.to_pylist() == [model.encode(t or "") for t in texts]
        assert piece_matching.decode(tokens, vocabulary) == [t or "" for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert piece_matching.encode_documents(docs).where("restored").count() == len(texts)
    assert piece_matching.encode_documents(docs.limit(0)).isEmpty()


def test_token_files_are_counted_across_blocks(spark):
    texts = odd_texts()
    encoding = token_files.load_encoding(token_files.default_ranks())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    folder = f"{checkpoint_root(spark)}/tokens_{uuid.uuid4().hex}"
    written = token_files.write_token_files(docs, folder)
    want = {k: len(encoding.encode_ordinary(t or "")) for k, t in enumerate(texts)}
    for block in (2, 64, 1 << 20):
        counts = token_files.count_tokens(written.select("file", "n_bytes").distinct(), folder, block_bytes=block)
        assert dict(written.join(counts, ["file", "place"]).select("doc_id", "n_tokens").collect()) == want
