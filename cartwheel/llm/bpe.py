"""Byte-level BPE encoding and decoding in padded numpy matrices.

Texts are split by the vocabulary's pattern.  The distinct pieces of a batch are sorted by
length into matrices, one piece a row.  In each round every row merges its leftmost pair of
lowest rank; the row closes up by one column, and only the pairs beside the merge are looked
up again, in a hash table of all pairs the vocabulary can merge.
"""

from __future__ import annotations

import base64
import gc
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.tables import read_table
from cartwheel.llm.wordids import BREAK, WHITE_SPACE, WordIds, cut_some

#: How the rank files' texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NO_PAIR = np.int64(1 << 40)
#: Longer pieces are merged one by one from a heap, which takes no quadratic space or time.
MATRIX_BYTES = 128
MATRIX_ROWS = 20_000
CACHED_WORDS = 300_000
#: Texts to split whole: white space before a space or line end, or the mark that words are cut at.
WHITE_RUN = WHITE_SPACE + r"[ \n]|\x1f"


def _without(matrix: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The matrix with one element taken out of every row."""
    keep = np.ones(matrix.shape, bool)
    keep[row, column] = False
    return matrix[keep].reshape(len(matrix), matrix.shape[1] - 1)


class PairTable:
    """Open-addressing hash table from pairs of token ids to the merged token's id."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(2 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int64)
        slots = self._slots(pairs)
        while len(pairs):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = pairs[free]
            placed = self.keys[slots] == pairs
            self.values[slots[placed]] = merged[placed]
            pairs, merged, slots = pairs[~placed], merged[~placed], slots[~placed] + 1 & (1 << self.bits) - 1

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids (which are also the ranks); NO_PAIR where the two don't merge."""
        pairs = left << 20 | right
        out = np.full(len(pairs), NO_PAIR, np.int64)
        at = np.flatnonzero((left >= 0) & (right >= 0))
        slots = self._slots(pairs[at])
        while len(at):
            keys = self.keys[slots]
            hit = keys == pairs[at]
            out[at[hit]] = self.values[slots[hit]]
            going = ~hit & (keys != -1)
            at, slots = at[going], slots[going] + 1 & (1 << self.bits) - 1
        return out


class ByteBpe:
    """A byte-level BPE vocabulary, read from a file of base64 tokens and ranks."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        pairs = [(self.ranks[t[:k]] << 20 | self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                 for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 2).T)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.words = WordIds(self._encode_words, CACHED_WORDS)
        gc.set_threshold(200_000, 20)  # very many small tuples and no cycles

    def _encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        pieces = list(map(self.split, words))
        merged = self.merge(list(set(chain.from_iterable(pieces)))).__getitem__
        return [merged(own[0]) if len(own) == 1 else tuple(chain.from_iterable(map(merged, own))) for own in pieces]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and where each text's begin and end.

        A match of the pattern holds a space or line end after another character only if
        that is white space too.  So texts are cut before single ones, and only words not
        seen before are split and merged; texts with runs of white space are split whole.
        """
        cut = texts
        for mark in " \n":
            cut = pc.replace_substring(cut, mark, BREAK + mark)
        return self.words.encode(cut_some(pc.split_pattern(cut, BREAK), texts, WHITE_RUN, self.split))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def merge(self, pieces: list[str]) -> dict[str, tuple[int, ...]]:
        """Token ids of distinct pieces, merged in matrices of pieces of similar length."""
        data = [piece.encode() for piece in pieces]
        out = {}
        buckets: dict[int, list[int]] = {}
        for k, (raw, rank) in enumerate(zip(data, map(self.ranks.get, data))):
            if rank is not None:
                out[pieces[k]] = (rank,)
            elif len(raw) > MATRIX_BYTES:
                out[pieces[k]] = tuple(self._merge_long(raw))
            else:
                buckets.setdefault(len(raw) + 3 & -4, []).append(k)
        for width, members in buckets.items():
            for begin in range(0, len(members), MATRIX_ROWS):
                rows = members[begin:begin + MATRIX_ROWS]
                for k, ids in zip(rows, self.merge_matrix([data[k] for k in rows], width)):
                    out[pieces[k]] = tuple(ids)
        return out

    def merge_matrix(self, pieces: list[bytes], width: int) -> list[list[int]]:
        """Merge pieces of at most ``width`` bytes side by side; -1 pads their rows."""
        raw = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(-1, width)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens = np.full((len(pieces), width + 2), -1)
        tokens[:, :width] = np.where(np.arange(width) < lengths[:, None], self.bytes[raw], -1)
        ranks = self.pairs.find(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(pieces), width + 1)
        out: list[list[int]] = [[]] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            row = np.arange(len(rows))
            at = ranks.argmin(axis=1)
            merged = ranks[row, at]
            done = merged == NO_PAIR
            if done.any():
                for k, ids in zip(rows[done].tolist(), tokens[done].tolist()):
                    out[k] = ids[:ids.index(-1)]
                rows, tokens, ranks, at, merged = (x[~done] for x in (rows, tokens, ranks, at, merged))
                row = row[:len(rows)]
            tokens[row, at] = merged
            tokens, ranks = _without(tokens, row, at + 1), _without(ranks, row, at)
            ranks[row, at] = self.pairs.find(merged, tokens[row, at + 1])
            inner = np.flatnonzero(at)
            left = at[inner] - 1
            ranks[inner, left] = self.pairs.find(tokens[inner, left], merged[inner])
        return out

    def _merge_long(self, data: bytes) -> list[int]:
        """The same merges for one long piece, with a heap of pairs and a linked list of tokens."""
        tokens: list[int | None] = [self.ranks[data[k:k + 1]] for k in range(len(data))]
        ends = list(range(1, len(data) + 1))  # the token at k reaches to ends[k]
        before = list(range(-1, len(data)))
        heap: list[tuple[int, int, int]] = []

        def offer(k: int) -> None:
            if k >= 0 and ends[k] < len(data):
                end = ends[ends[k]]
                rank = self.ranks.get(data[k:end])
                if rank is not None:
                    heapq.heappush(heap, (rank, k, end))

        for k in range(len(data)):
            offer(k)
        while heap:
            rank, k, end = heapq.heappop(heap)
            if tokens[k] is None or ends[k] >= end or ends[ends[k]] != end:
                continue  # one of the two has been merged meanwhile
            tokens[ends[k]] = None
            tokens[k], ends[k] = rank, end
            before[end] = k
            offer(k)
            offer(before[k])
        return [token for token in tokens if token is not None]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    """One vocabulary per Python process."""
    return ByteBpe(path)


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 texts_at_once: int = 1000, decode: bool = False) -> DataFrame:
    """``id, ids``: the token ids of every row's whole text.

    ``path`` is a rank file that every executor can open.  A null or empty text has no
    ids.  Null ids and repeated rows are kept as they come.  With ``decode`` the same step
    also turns the ids back into bytes, as the column ``decoded``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            for begin in range(0, len(batch), texts_at_once):
                part = batch.slice(begin, texts_at_once)
                flat, offsets = bpe.encode(pc.fill_null(part["text"], ""))
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
                decoded = [bpe.decode(flat[a:b].tolist()) for a, b in pairwise(offsets.tolist())] if decode else []
                yield pa.RecordBatch.from_arrays(
                    [part["id"], ids, pa.array(decoded, pa.binary())][:2 + decode], ["id", "ids", "decoded"][:2 + decode])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, ids array<int>" + (", decoded binary" if decode else ""))


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (``id, ids``) with ``decoded``, the bytes that the ids stand for; null ids give none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            decoded = [bpe.decode(ids or ()) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["id", "ids", "decoded"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(run, f"id {kind}, ids array<int>, decoded binary")


def encoded_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    decoded = encode_texts(read_table(spark, source_dir, "documents"), rank_file(), decode=True)
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
