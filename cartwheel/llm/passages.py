"""Removing repeated word passages with recompression.

Words are named by hashes of their content.  Rounds then replace, everywhere in the
corpus at once, runs of one token and pairs of a left and a right token by new names; the
side a token takes and the new names depend on nothing but content, so all tasks name
alike without exchanging dictionaries.  Equal passages get equal symbols except near their
ends.  Each symbol carries the range of words that decided it: a window that contains this
range holds the symbol wherever it occurs.  Spark counts the symbols over the corpus; those
that occur again reveal repeated passages, which are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.repeats import Units, covered, gram_hashes, mixed, smallest_in_reach, unpacked, with_repeats
from cartwheel.llm.tables import read_table

WINDOW_WORDS = 20
PAIR_ROUNDS = 2
#: Of each word's hash, as many bytes are compared.
WORD_BYTES = 6
NOWHERE = 1 << 40


def _word_codes(text: str) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, text.encode().split()), np.uint64)


def recompress(names: np.ndarray, of: np.ndarray, rounds: int = PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of token sequences: name, and first and end position of the tokens that decided it.

    ``of`` numbers the documents; nothing is merged across them.  A symbol that would be
    another one if the document went on has a range that reaches past every window.
    """
    edge = np.concatenate([[True], of[1:] != of[:-1]]) if len(of) else np.empty(0, bool)
    begin = np.flatnonzero(edge | np.concatenate([[True], names[1:] != names[:-1]])[:len(names)])
    end = np.append(begin[1:], len(names))
    times = (end - begin).astype(np.uint64)
    names, of, first = names[begin], of[begin], edge[begin]
    names = np.where(times > 1, mixed(names + times), names)
    final = np.append(first[1:], True)
    low, high = np.where(first, -NOWHERE, begin - 1), np.where(final, NOWHERE, end + 1)
    for number in range(rounds):
        right = (mixed(names + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        following = np.append(~first[1:], False)  # has a right neighbour in its document
        head = ~right & following & np.append(right[1:], False)
        tail = np.concatenate([[False], head[:-1]])
        before, after = np.concatenate([[-NOWHERE], low[:-1]]), np.append(high[1:], NOWHERE)
        low = np.where(right & ~tail, np.minimum(low, np.where(first, -NOWHERE, before)), low)
        high = np.where(head | ~right, np.maximum(high, np.where(following, after, NOWHERE)), high)
        pair = mixed(names * np.uint64(3) + np.append(names[1:], np.uint64(0)) + np.uint64(number))
        names = np.where(head, pair, names)[~tail]
        low, high, first = low[~tail], high[~tail], first[~tail]
    return names, low, high


def word_units(length: int = WINDOW_WORDS) -> Units:
    """Words as units; a window's anchor is the smallest symbol decided within it."""
    reach = max(1, 3 * length // 8)

    def anchors(codes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names, low, high = recompress(codes, of)
        usable = (low >= 0) & (high - low <= reach)
        none = np.uint64(0xFFFFFFFFFFFFFFFF)
        ranks = np.full(len(codes), none)
        np.minimum.at(ranks, low[usable], mixed(names[usable]) >> np.uint64(1))
        at = smallest_in_reach(ranks, length - reach + 1)
        whole = gram_hashes(codes, length)
        at = at[:len(whole)]
        bare = ranks[at] == none  # no symbol is decided inside: the window stands for itself
        return np.where(bare, np.arange(len(at)), at), np.where(bare, whole, gram_hashes(codes, reach)[at] ^ ranks[at])

    return Units(length, WORD_BYTES, _word_codes, anchors)


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for packed, repeats in zip(batch["packed"], batch["repeats"]):
                words = unpacked(packed.as_py()).encode().split()
                gone = covered(repeats.as_py(), length, len(words))
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, out in zip(words, gone.tolist()) if not out).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept"])
    return run


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word of a run of ``window_words`` words that also starts earlier.

    Earlier means a smaller id, or the same document and a smaller start; windows never
    cross documents and are judged on the texts as given.  Returns ``id, n_words,
    n_removed, kept`` (the remaining words, joined by single spaces).  Null texts have no
    words.  Rows with a null id come back whole and remove nothing elsewhere.  Rows with
    the same id and text are the same document and lose the same words; different texts
    under one id are different documents, in an order that their content decides.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return with_repeats(texts, word_units(window_words)).mapInArrow(
        _cut(window_words), f"id {kind}, n_words long, n_removed long, kept string")


def repeated_passages_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document keeps after repeated passages of 20 words are removed."""
    kept = drop_repeated_passages(read_table(spark, source_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
