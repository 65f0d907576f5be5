"""SentencePiece encoding and decoding by suffix-array matching.

The different words of a batch are put one after another and indexed by a suffix array.  Binary
search finds the range of suffixes that start with each piece of the vocabulary, which gives
all its occurrences at once.  Sorted by position, these are the edges between the places where
a word can be cut.

The vocabulary is of the byte-pair kind.  There the right cut is not the shortest path but
the result of merging neighbours in order of rank, so the edges are relaxed in that order: an
edge takes effect when it joins exactly two current symbols and no better one is left in its
word.  All words of a batch advance together.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.common import read_table
from bazaarflow.llm.words import blocks, span_hashes, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
KEY_BYTES = 8
KEPT_WORDS = 1_000_000  # words whose tokens a task remembers for its next batches
SPACE = "▁"  # stands for a space in pieces


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``begin[k], begin[k] + 1, ...``, ``size[k]`` of them for each k."""
    total = np.cumsum(size)
    return np.repeat(begin - total + size, size) + np.arange(total[-1] if len(total) else 0)


def _keys(data: np.ndarray, positions: np.ndarray, words: int) -> np.ndarray:
    """The next ``8 * words`` bytes from each position, as numbers that sort like them."""
    padded = np.concatenate([data, np.zeros(KEY_BYTES * words, np.uint8)])
    window = np.lib.stride_tricks.sliding_window_view(padded, KEY_BYTES)
    return np.stack([np.ascontiguousarray(window[positions + KEY_BYTES * k]).view(">u8")[:, 0].astype(np.uint64) for k in range(words)])


class Vocabulary:
    """The pieces of a model file, ordered for the search."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.full(256, model.unk_id(), np.int32)
        plain = []
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.byte_ids[int(name[3:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain.append(i)
        self.ids = np.array(plain, np.int64)
        self.texts = [names[i].replace(SPACE, " ").encode() for i in plain]
        self.chars = np.array([len(names[i]) for i in plain])
        scores = np.array([model.get_score(i) for i in plain])
        self.rank = np.unique(-scores, return_inverse=True)[1]
        self.sizes = np.array([len(t) for t in self.texts])
        self.key_words = 2  # the longest pieces are compared as a whole
        width = KEY_BYTES * self.key_words
        self.low, self.high = (self._bounds(width, fill) for fill in (b"\x00", b"\xff"))
        self.prefixes = np.unique(np.append(self.low[0][self.sizes > KEY_BYTES], np.uint64(2**64 - 1)))
        # A piece inside one of better rank can open the way for that one, so it is merged singly.
        known = {names[i]: k for k, i in enumerate(plain)}
        self.single = np.zeros(len(plain), bool)
        for k, i in enumerate(plain):
            name = names[i]
            for a in range(len(name)):
                for b in range(a + 2, len(name) + 1):
                    inner = known.get(name[a:b])
                    if inner is not None and inner != k and self.rank[inner] >= self.rank[k]:
                        self.single[inner] = True
        # Bytes that no longer piece holds always stand alone.
        self.lone = np.ones(256, bool)
        self.lone[list({b for t, c in zip(self.texts, self.chars) if c > 1 for b in t})] = False
        self.lone[128:] = False
        self.words = KnownWords()
        self.output = [b""] * size
        for i, text in zip(plain, self.texts):
            self.output[i] = text
        for value, i in enumerate(self.byte_ids):
            if i != model.unk_id():
                self.output[i] = bytes([value])
        self.output_sizes = np.array([len(t) for t in self.output])
        self.output_starts = np.cumsum(self.output_sizes) - self.output_sizes
        self.output_bytes = np.frombuffer(b"".join(self.output), np.uint8)

    def _bounds(self, width: int, fill: bytes) -> np.ndarray:
        data = np.frombuffer(b"".join(t[:width].ljust(width, fill) for t in self.texts), np.uint8)
        return _keys(data, np.arange(len(self.texts)) * width, self.key_words)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _search(keys: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search for many keys of several words: how many suffixes are below each one."""
    low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], keys.shape[1])
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        below = np.full(wanted.shape[1], after)
        for own, key in zip(keys[::-1], wanted[::-1]):
            below = np.where(own[middle] == key, below, own[middle] < key)
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def find_pieces(data: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Start and piece number of every occurrence of every piece in ``data``, by position."""
    starts = np.flatnonzero(((data & 0xC0) != 0x80) & (data != 0))
    keys = _keys(data, starts, vocabulary.key_words)
    order = np.argsort(keys[0])
    same = np.diff(keys[0][order]) == 0
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    # The second key matters only after the first eight bytes of a longer piece.
    prefix = keys[0][order[tied]]
    tied = tied[vocabulary.prefixes[np.searchsorted(vocabulary.prefixes, prefix)] == prefix]
    if len(tied):
        group = np.cumsum(np.append(True, ~same))[tied]
        order[tied] = order[tied][np.lexsort((keys[1][order[tied]], group))]
    suffixes, keys = starts[order], keys[:, order]
    begin, end = _search(keys, vocabulary.low, False), _search(keys, vocabulary.high, True)
    piece = np.repeat(np.arange(len(begin)), end - begin)
    at = suffixes[_spread(begin, end - begin)]
    fits = np.ones(len(at), bool)
    for k in np.flatnonzero(vocabulary.sizes[piece] > KEY_BYTES * vocabulary.key_words):
        text = vocabulary.texts[piece[k]]  # the keys hold only the start of the longest pieces
        fits[k] = data[at[k] : at[k] + len(text)].tobytes() == text
    bits = len(begin).bit_length()
    edges = np.sort((at[fits] << bits) | piece[fits])
    return edges >> bits, edges & ((1 << bits) - 1)


def merge_symbols(data: np.ndarray, word: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Position and id of every token in ``data``; ``word`` numbers the word of each byte."""
    at, piece = find_pieces(data, vocabulary)
    token = np.full(len(data) + 1, -1, np.int64)
    one = vocabulary.chars[piece] == 1
    token[at[one]] = vocabulary.ids[piece[one]]
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    following = np.zeros(len(data) + 2, np.int64)  # where the symbol that starts here ends
    following[starts] = np.append(starts[1:], len(data))
    following[len(data) :] = len(data) + 1
    current = np.zeros(len(data) + 1, bool)
    current[starts] = current[-1] = True

    at, piece = at[~one], piece[~one]
    end, owner, rank = at + vocabulary.sizes[piece], word[at], vocabulary.rank[piece]
    while len(at):
        ready = np.flatnonzero(following[following[at]] == end)
        if not len(ready):
            break
        first = np.diff(owner[ready], prepend=-1) != 0
        best = np.minimum.reduceat(rank[ready], np.flatnonzero(first))
        ready = ready[rank[ready] == best[np.cumsum(first) - 1]]
        first = np.diff(owner[ready], prepend=-1) != 0
        alone = vocabulary.single[piece[ready]]
        ready = ready[first | ~(alone | alone[first][np.cumsum(first) - 1])]
        # Of neighbours that share a symbol, every other one is merged, from the left.
        begin, middle = at[ready], following[at[ready]]
        new_chain = np.ones(len(ready), bool)
        new_chain[1:] = begin[1:] != middle[:-1]
        place = np.arange(len(ready))
        place = place - np.maximum.accumulate(np.where(new_chain, place, 0))
        ready = ready[place % 2 == 0]
        current[following[at[ready]]] = False
        following[at[ready]] = end[ready]
        token[at[ready]] = vocabulary.ids[piece[ready]]
        alive = current[at] & current[end] & (following[at] < end)
        at, piece, end, owner, rank = at[alive], piece[alive], end[alive], owner[alive], rank[alive]

    known = current[:-1] & (token[:-1] >= 0)
    # Characters without a piece are spelled in bytes.
    symbol = np.maximum.accumulate(np.where(current[:-1], np.arange(len(data)), 0))
    spelled = token[symbol] < 0
    places = np.flatnonzero((known | spelled) & (data != 0))
    return places, np.where(spelled[places], vocabulary.byte_ids[data[places]], token[places]).astype(np.int32)


class KnownWords:
    """Tokens of words seen before, by hash; starts afresh when ``KEPT_WORDS`` are exceeded."""

    def __init__(self):
        self.hashes, self.starts, self.counts, self.tokens = np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(2)), np.zeros(0, np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        return at, (at < len(self.hashes)) & (np.append(self.hashes, np.uint64(0))[at] == hashes)

    def add(self, hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> None:
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, starts + len(self.tokens))
        self.counts = np.insert(self.counts, at, counts)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.tokens = np.concatenate([self.tokens, tokens])


def encode(column: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Token ids of each text; nulls and empty texts have none.

    A space goes before each text, as the model expects; NUL characters are left out.
    """
    column = pc.replace_substring(pc.replace_substring(pc.fill_null(column, ""), SPACE, " "), "\0", "")
    column = pc.if_else(pc.equal(pc.binary_length(column), 0), column, pc.binary_join_element_wise(" ", column, ""))
    data, bounds = text_bytes(column)
    if not len(data):
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(column) + 1, np.int32)), pa.array([], pa.int32()))
    # No piece has a space after another character, so words are cut there.
    space, lone = data == 32, vocabulary.lone[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut |= lone
    cut[1:] |= lone[:-1]
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    begin = np.flatnonzero(cut)
    end = np.append(begin[1:], len(data))
    hashes, first, which = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
    if len(vocabulary.words.hashes) > KEPT_WORDS:
        vocabulary.words = KnownWords()
    new = ~vocabulary.words.find(hashes)[1]
    sizes = (end[first] - begin[first])[new]
    own = np.zeros(int(sizes.sum()) + len(sizes), np.uint8)  # each new word and a NUL
    starts = np.cumsum(sizes + 1) - sizes - 1
    own[_spread(starts, sizes)] = data[_spread(begin[first][new], sizes)]
    places, tokens = merge_symbols(own, np.repeat(np.arange(len(sizes)), sizes + 1), vocabulary)
    low = np.searchsorted(places, starts)
    vocabulary.words.add(hashes[new], low, np.searchsorted(places, starts + sizes) - low, tokens)
    at, _ = vocabulary.words.find(hashes)
    low, counts = vocabulary.words.starts[at], vocabulary.words.counts[at]
    ids = vocabulary.words.tokens[_spread(low[which], counts[which])]
    ends = np.concatenate([[0], np.cumsum(counts[which])])
    offsets = ends[np.searchsorted(begin, bounds)]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))


def decode(tokens: pa.ListArray, vocabulary: Vocabulary) -> list[str]:
    """The texts again: pieces one after another, without the first space."""
    ids, offsets = tokens.values.to_numpy(), tokens.offsets.to_numpy()
    sizes = vocabulary.output_sizes[ids]
    data = vocabulary.output_bytes[_spread(vocabulary.output_starts[ids], sizes)].tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    return [data[a:b].decode("utf-8", "replace")[1:] for a, b in zip(ends[:-1], ends[1:])]


def encode_batches(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Encode ``doc_id, text`` in small blocks: a block takes some hundred times its size in memory."""
    for part in blocks(batches):
        tokens = encode(part.column("text"), vocabulary)
        same = pc.equal(pa.array(decode(tokens, vocabulary), pa.string()), pc.fill_null(part.column("text"), ""))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), tokens, pc.cast(pc.list_value_length(tokens), pa.int64()), same],
            ["doc_id", "tokens", "n_tokens", "restored"],
        )


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, tokens, n_tokens, restored``: ``restored`` tells whether decoding gives the text.

    It does for all texts without U+2581 and NUL.  A null text counts as empty.  The model file
    is sent to the executors.
    """
    context = docs.sparkSession.sparkContext
    model = model or default_model()
    context.addFile(model)
    name = os.path.basename(model)

    def run(batches):
        yield from encode_batches(batches, load_vocabulary(SparkFiles.get(name)))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, tokens array<int>, n_tokens long, restored boolean")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return encode_documents(read_table(spark, folder, "documents"))
