"""Token ids of a corpus in wavelet-matrix files.

Each file holds the ids of consecutive documents as succinct bit planes, most significant
bit first; behind a plane, all tokens with a 0 there come before those with a 1.  Ranks kept
for each block of a plane give any single token, the number of occurrences of an id before a
position, and the position of its n-th occurrence, without unpacking the rest of the file.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwheel.llm.binfiles import read_binary, write_binary
from cartwheel.llm.tables import new_folder, read_table
from cartwheel.llm.wordids import WordIds

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARD_TOKENS = 1 << 22
BLOCK_BYTES = 1 << 13
MAGIC = b"WVM1"
#: magic, writing task, number within the task, tokens, bit planes, bytes of the document table
HEADER = "<4sIIQII"
TEXTS_AT_ONCE = 1024
CACHED_WORDS = 500_000
#: Marks at the end of a word.  A capital I with dot ends in another mark once it is lower-cased.
LAST_MARKS = r"([^\PL\x{130}]|\pN)([!-/:-@\[-`{-~]+) "
#: Its lower case depends on the letters around it.
SIGMA = "\N{GREEK CAPITAL LETTER SIGMA}"


class TokenShard:
    """One file: build it from ids, or open its bytes."""

    def __init__(self, content: bytes):
        magic, self.task, self.number, self.size, self.levels, table = struct.unpack_from(HEADER, content)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = struct.calcsize(HEADER)
        self.documents = pa.ipc.open_stream(zstandard.decompress(content[at:at + table])).read_all()
        at += table
        self.blocks = -(-self.size // (8 * BLOCK_BYTES))
        directory = np.frombuffer(content, "<u8", 2 * self.levels * self.blocks, at).reshape(2, self.levels, self.blocks)
        offsets, self.ones = directory  # where each block starts; ones of its plane before it
        self.data = memoryview(content)[at + directory.nbytes:]
        self.limits = [*offsets.ravel().tolist(), len(self.data)]
        self._block = lru_cache(maxsize=256)(self._unpack)
        self.totals = [int(self.ones[k, -1]) + int(self._block(k, self.blocks - 1).sum()) if self.blocks else 0
                       for k in range(self.levels)]

    @staticmethod
    def build(ids: np.ndarray, documents: pa.Table, task: int = 0, number: int = 0) -> bytes:
        """File content for ``ids``; ``documents`` lists the documents and their token counts."""
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_table(documents)
        press = zstandard.ZstdCompressor().compress
        table = press(sink.getvalue().to_pybytes())
        offsets, ones, blocks, at = [], [], [], 0
        ids = ids.astype(np.min_scalar_type((1 << levels) - 1))
        for level in reversed(range(levels)):
            bits = (ids & (1 << level)).astype(bool)
            packed, before = np.packbits(bits, bitorder="little"), 0
            for begin in range(0, len(packed), BLOCK_BYTES):
                block = packed[begin:begin + BLOCK_BYTES].tobytes()
                offsets.append(at)
                ones.append(before)
                before += int(np.bitwise_count(packed[begin:begin + BLOCK_BYTES]).sum())
                blocks.append(press(block))
                at += len(blocks[-1])
            ids = np.concatenate([np.compress(~bits, ids), np.compress(bits, ids)])
        return b"".join([struct.pack(HEADER, MAGIC, task, number, len(ids), levels, len(table)), table,
                         np.array([offsets, ones], "<u8").tobytes(), *blocks])

    def _packed(self, level: int, block: int) -> bytes:
        at = level * self.blocks + block
        return zstandard.decompress(self.data[self.limits[at]:self.limits[at + 1]])

    def _unpack(self, level: int, block: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self._packed(level, block), np.uint8), bitorder="little", count=min(
            8 * BLOCK_BYTES, self.size - 8 * BLOCK_BYTES * block))

    def _ones_before(self, level: int, position: int) -> int:
        block, inside = divmod(position, 8 * BLOCK_BYTES)
        if block == self.blocks:
            return self.totals[level]
        return int(self.ones[level, block]) + int(self._block(level, block)[:inside].sum())

    def token(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for level in range(self.levels):
            bit = int(self._block(level, position // (8 * BLOCK_BYTES))[position % (8 * BLOCK_BYTES)])
            before = self._ones_before(level, position)
            position = self.size - self.totals[level] + before if bit else position - before
            value = 2 * value + bit
        return value

    def _descend(self, token: int, end: int) -> tuple[int, int]:
        begin = 0
        for level in range(self.levels):
            low, high = self._ones_before(level, begin), self._ones_before(level, end)
            if token >> self.levels - 1 - level & 1:
                zeros = self.size - self.totals[level]
                begin, end = zeros + low, zeros + high
            else:
                begin, end = begin - low, end - high
        return begin, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end`` (default: in the whole file)."""
        if token >> self.levels:
            return 0
        begin, end = self._descend(token, self.size if end is None else end)
        return end - begin

    def find(self, token: int, occurrence: int) -> int:
        """Position of the occurrence with this number, counted from 0."""
        if not 0 <= occurrence < self.count(token):
            raise IndexError(occurrence)
        position = self._descend(token, self.size)[0] + occurrence
        for level in reversed(range(self.levels)):
            bit = token >> self.levels - 1 - level & 1
            rank = position - (self.size - self.totals[level] if bit else 0)
            low, high = 0, self.size  # the smallest position with rank + 1 such bits up to it
            while low < high:
                middle = (low + high) // 2
                ones = self._ones_before(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > rank:
                    high = middle
                else:
                    low = middle + 1
            position = low
        return position

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.size, np.min_scalar_type((1 << self.levels) - 1))
        for level in reversed(range(self.levels)):  # undo the sorting of one plane after the other
            plane = np.frombuffer(b"".join([self._packed(level, block) for block in range(self.blocks)]), np.uint8)
            bits = np.unpackbits(plane, bitorder="little", count=self.size).view(bool)
            zeros = self.size - self.totals[level]
            below, values = values, np.empty_like(values)
            below[zeros:] |= values.dtype.type(1 << self.levels - 1 - level)
            values[bits] = below[zeros:]
            values[~bits] = below[:zeros]
        return values.astype(np.uint32)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and lower-cases words.

    Its tokens never span a space, so every distinct word is encoded once and remembered.
    A word of letters alone is a single piece to the tokenizer and goes straight to its
    merge table, in the byte alphabet of byte-level vocabularies; others take the whole way.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        codes = {b: 256 + k for k, b in enumerate(hidden)}
        self.alphabet = "".join([chr(codes.get(b, b)) for b in range(256)])
        self.words = WordIds(self._encode_words, CACHED_WORDS)

    def _encode_words(self, words: list[str]) -> list[tuple[int, ...] | None]:
        """Ids of distinct words without line breaks, prepared all at once."""
        text = "\n".join(words)
        low = text.lower()
        single = [word.isalpha() or not word for word in low.split("\n")]
        if SIGMA in text or not unicodedata.is_normalized("NFC", text):
            single = [one and SIGMA not in word and unicodedata.is_normalized("NFC", word) for one, word in zip(single, words)]
        pieces = charmap_decode(low.encode(), "strict", self.alphabet)[0].split(self.alphabet[ord("\n")])
        tokenize = self.tokenizer.model.tokenize
        found = [tuple([token.id for token in tokenize(piece)]) if one else None for one, piece in zip(single, pieces)]
        rest = [k for k, one in enumerate(single) if not one]
        for k, result in zip(rest, self.tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False)):
            found[k] = tuple(result.ids)
        return found

    def encode(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, each followed by ``end_id``, and where each text's begin and end.

        Marks behind a word's last letter or digit are a piece of their own, so they are
        cut off; with them and with capitals out of the way far fewer words are distinct.
        """
        plain = pc.replace_substring(pc.ascii_lower(texts), "\n", " ")
        cut = pc.split_pattern(pc.replace_substring_regex(plain, LAST_MARKS, r"\1 \2 "), " ")
        ids, bounds = self.words.encode(cut)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _encode_shards(path: str, end_id: int, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path).encode
        task, number, size = TaskContext.get().partitionId(), 0, 0
        ids: list[np.ndarray] = []
        documents: list[pa.RecordBatch] = []

        def shard() -> pa.RecordBatch:
            content = TokenShard.build(np.concatenate(ids), pa.Table.from_batches(documents), task, number)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for begin in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                own, bounds = encode(pc.fill_null(part["text"], ""), end_id)
                ids.append(own)
                documents.append(pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(bounds))], ["id", "tokens"]))
                size += len(own)
                if size >= shard_tokens:
                    yield shard()
                    ids, documents, size, number = [], [], 0, number + 1
        if documents:
            yield shard()
    return run


def write_token_shards(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id",
                       text_col: str = "text", end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all texts in ascending id order and write them as wavelet-matrix files.

    ``end_id`` follows every document; a null or empty text is that id alone.  Null ids
    come first; repeated rows are written as often as they occur.  A file is closed once
    it holds ``shard_tokens`` ids, so memory does not grow with a task's share.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shards = (texts.repartitionByRange("id").sortWithinPartitions("id")
              .mapInArrow(_encode_shards(tokenizer_path, end_id, shard_tokens), "content binary"))
    write_binary(shards, folder, separator="\n", one_row_a_file=True)


def read_token_shards(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """``id, start, n_tokens, crc32`` of every document, read from the files.

    ``start`` counts the ids of all documents before it; ``crc32`` is that of its ids as
    little-endian 32-bit numbers.
    """

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [struct.unpack_from(HEADER, content.as_buffer()) for content in batch["content"]]
            yield pa.RecordBatch.from_arrays([pa.array([h[k] for h in heads], pa.int64()) for k in (1, 2, 3)],
                                             ["task", "number", "size"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                shard = TokenShard(content.as_py())
                counts = shard.documents["tokens"].to_numpy()
                ends = np.cumsum(counts)
                data = memoryview(shard.tokens().astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (end - count):4 * end]) for end, count in zip(ends.tolist(), counts.tolist())]
                places = [pa.array(np.full(len(counts), k), pa.int64()) for k in (shard.task, shard.number)]
                yield from pa.table([*places, shard.documents["id"], pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                                    ["task", "number", "id", "inside", "n_tokens", "crc32"]).to_batches()

    files = read_binary(spark, folder)
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.mapInArrow(sizes, "task long, number long, size long").select(
        "task", "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return (files.mapInArrow(documents, f"task long, number long, id {id_type}, inside long, n_tokens long, crc32 long")
            .join(offsets, ["task", "number"])
            .select("id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "crc32"))


def token_shard_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's ids stand in the written token files, with their checksum."""
    folder = new_folder(spark, "token-shards")
    write_token_shards(read_table(spark, source_dir, "documents"), folder, tokenizer_file())
    return read_token_shards(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))
