"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both cut a text into tokens; where a token of each ends at the same byte, the text is cut
into groups.  A shared end is looked for near the middle, then in both halves, until no
interval has one left.  The tokens of a group are linked with each other, and a link counts
the more, the more documents hold it.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.tables import read_table, stored
from cartwheel.llm.wordids import WHITE_SPACE, WordIds, cut_some

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A token's place in a group: its id, whether it is the second tokenizer's, whether the last of its own there.
SECOND, LAST = 1 << 20, 1 << 21
ID = SECOND - 1
#: A word that one tokenizer does not spell as it is written.
UNFIT = 1 << 22
CACHED_WORDS = 150_000
WORDS_AT_ONCE = 2000
TEXTS_AT_ONCE = 200
#: Groups with more links are counted by distinct ids, so that no list of all their links is made.
LISTED_LINKS = 4096
#: Counted links that are sent to the executors at once.
BROADCAST_LINKS = 2_000_000
#: No token reaches across a space that stands alone, unless white space is on both of its sides.
SINGLE_SPACE = re.compile(r"(?<=[^ ]) (?=\S)|(?<=\S) (?=[^ ])")
OTHER_SPACES = f"^ |  | $|{WHITE_SPACE} {WHITE_SPACE}"


def shared_groups(first: Sequence[int], second: Sequence[int]) -> list[tuple[int, int]]:
    """How many tokens of each side lie before the end of every group.

    ``first`` and ``second`` are the ascending ends of the two sides' tokens; the last is shared.
    """
    groups = []
    waiting = [(0, len(first) - 1, 0, len(second) - 1)] if first else []
    while waiting:
        a, a_last, b, b_last = waiting.pop()
        middle = (a + a_last) // 2
        for step in range(a_last - a + 2):
            k = middle + (step + 1) // 2 * (1 if step % 2 else -1)
            if not a <= k < a_last:
                continue
            found = bisect_left(second, first[k], b, b_last)
            if found < b_last and second[found] == first[k]:
                waiting += [(k + 1, a_last, found + 1, b_last), (a, k, b, found)]
                break
        else:
            groups.append((a_last + 1, b_last + 1))
    return groups


class Aligner:
    """Aligns a byte-level tokenizer (first) with a piece tokenizer that puts a space before texts (second)."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_path)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_path)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        alphabet = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        names = map(self.first.id_to_token, range(self.first.get_vocab_size()))
        self.first_bytes = [bytes(alphabet.get(c, 0) for c in name or "") for name in names]
        self.first_sizes = list(map(len, self.first_bytes))
        self.second_bytes = [self._piece_bytes(self.second.id_to_piece(k)) for k in range(len(self.second))]
        self.words = WordIds(self._align_words, CACHED_WORDS)
        last = pa.array([f"{k}|" for k in range(len(self.first_bytes))] + [f"{k};" for k in range(len(self.second_bytes))])
        inner = pa.array([f"{k}," for k in range(len(self.first_bytes))] + [f"{k}," for k in range(len(self.second_bytes))])
        self.shown = pa.concat_arrays([inner, last])

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    def _first_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, with a space before it."""
        bare = [word == word.strip() for word in words]  # others could join with what stands beside them
        texts = ["".join([" " + word for word, own in zip(words, bare) if own]),
                 *(" " + word for word, own in zip(words, bare) if not own)]
        joined, *alone = [found.ids for found in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        ends = np.cumsum(np.fromiter((self.first_sizes[k] for k in joined), np.int64, len(joined)))
        stops = np.cumsum([1 + len(word.encode()) for word, own in zip(words, bare) if own])
        cuts = iter(pairwise([0, *(np.searchsorted(ends, stops) + 1).tolist()]))
        rest = iter(alone)
        return [joined[slice(*next(cuts))] if own else next(rest) for own in bare]

    def _align_words(self, words: list[str]) -> list[Sequence[int]]:
        """The groups of each word's tokens, as ids with their places."""
        return [tokens for begin in range(0, len(words), WORDS_AT_ONCE) for tokens in self._align_some(words[begin:begin + WORDS_AT_ONCE])]

    def _align_some(self, words: list[str]) -> list[Sequence[int]]:
        out: list[Sequence[int]] = []
        for word, own, second in zip(words, self._first_ids(words), self.second.encode(words, num_threads=1)):
            raw = f" {word}".encode()
            spelled = [[table[k] for k in ids] for table, ids in ((self.first_bytes, own), (self.second_bytes, second))]
            if b"".join(spelled[0]) != raw or b"".join(spelled[1]) != raw:
                out.append((UNFIT,))
                continue
            groups = [(1, 1)] if len(own) == 1 == len(second) else shared_groups(*(list(accumulate(map(len, x))) for x in spelled))
            tokens, a, b = [], 0, 0
            for a_end, b_end in groups:
                tokens += own[a:a_end]
                tokens[-1] |= LAST
                tokens += [k | SECOND for k in second[b:b_end]]
                tokens[-1] |= LAST
                a, b = a_end, b_end
            out.append(tokens)
        return out

    def align(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The groups of all texts, as ids with their places, and where each text's begin and end."""
        cut = cut_some(pc.split_pattern(texts, " "), texts, OTHER_SPACES, SINGLE_SPACE.split)
        tokens, bounds = self.words.encode(cut)
        unfit = np.diff(np.concatenate([[0], np.cumsum(tokens == UNFIT)])[bounds]) > 0
        unfit |= pc.equal(texts, "").to_numpy(zero_copy_only=False)
        if unfit.any():
            tokens = tokens[~np.repeat(unfit, np.diff(bounds))]
            bounds = np.concatenate([[0], np.cumsum(np.where(unfit, 0, np.diff(bounds)))])
        return tokens, bounds

    def show(self, tokens: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        second, last = (tokens & SECOND > 0) * len(self.first_bytes), (tokens & LAST > 0) * (len(self.shown) // 2)
        parts = self.shown.take(pa.array((tokens & ID) + second + last))
        return pc.utf8_rtrim(pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts), ""), ";")


def links(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair of ids and number of occurrences of every distinct link of a text.

    The pair is the first id, shifted by 20 bits, and the second.
    """
    last = np.flatnonzero(tokens & LAST)
    middle, end = last[::2] + 1, last[1::2] + 1  # every group has two sides
    begin = np.concatenate([[0], end[:-1]]).astype(np.int64)
    text = np.searchsorted(bounds, begin, "right") - 1
    ids = (tokens & ID).astype(np.int64)
    sizes = (middle - begin) * (end - middle)
    short = sizes <= LISTED_LINKS
    size, width = sizes[short], np.repeat((end - middle)[short], sizes[short])
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    pairs = [ids[np.repeat(begin[short], size) + inside // width] << 20 | ids[np.repeat(middle[short], size) + inside % width]]
    of, times = [np.repeat(text[short], size)], [np.ones(len(inside), np.int64)]
    for k in np.flatnonzero(~short):
        (a, a_times), (b, b_times) = (np.unique(ids[x:y], return_counts=True) for x, y in ((begin[k], middle[k]), (middle[k], end[k])))
        pairs.append((a[:, None] << 20 | b).ravel())
        times.append((a_times[:, None] * b_times).ravel())
        of.append(np.full(len(pairs[-1]), text[k]))
    of, pairs, times = map(np.concatenate, (of, pairs, times))
    order = np.lexsort((pairs, of))
    of, pairs = of[order], pairs[order]
    new = np.flatnonzero(np.append(True, (np.diff(of) != 0) | (np.diff(pairs) != 0))[:len(of)])
    return of[new], pairs[new], np.add.reduceat(times[order], new) if len(new) else times


@lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers match in every row's whole text.

    Returns ``id``; ``n_a`` and ``n_b``, the tokens of the first and the second tokenizer;
    ``n_groups``; ``groups``, their ids (see :meth:`Aligner.show`); and the distinct links
    between tokens as ``pairs`` (first id shifted by 20 bits, and second id), each found
    ``times`` times.  Texts start with a space.  Null and empty texts, and texts that one of
    the two does not spell byte for byte, have no tokens.  Null and repeated ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        for batch in batches:
            for begin in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                tokens, bounds = aligner.align(pc.fill_null(part["text"], ""))
                second, last = tokens & SECOND > 0, tokens & LAST > 0
                n_b, n_groups = (np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) for x in (second, second & last))
                of, pairs, times = links(tokens, bounds)
                starts = pa.array(np.searchsorted(of, np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(np.diff(bounds) - n_b), pa.array(n_b), pa.array(n_groups), aligner.show(tokens, bounds),
                     pa.ListArray.from_arrays(starts, pa.array(pairs)), pa.ListArray.from_arrays(starts, pa.array(times))],
                    ["id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                 "groups string, pairs array<long>, times array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best``: in how many rows of ``aligned`` two ids are linked.

    ``best`` tells whether the first id is linked with no other in more rows.  There are at
    most as many first ids as the vocabulary has, so those maxima are small.
    """
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents")),
                    "links")
    first = F.shiftright("pair", 20)
    most = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), first == F.col("first")).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, row_col: str) -> DataFrame:
    """``row_col, n_links, n_best, count_sum`` of all rows with links: how common their links are in all rows.

    ``n_best`` counts links whose first id has no more common one; ``count_sum`` adds up in
    how many rows each link is found.  The counted links go to the executors in blocks of
    bounded size, so the links of the texts are never shuffled.
    """
    counts = stored(count_links(aligned), "link-counts")
    found = aligned.select(row_col, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        row_col, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    blocks = counts.count() // BROADCAST_LINKS + 1
    sums = reduce(DataFrame.union, (
        found.join(F.broadcast(counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block)), "pair")
        .groupBy(row_col).agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                              F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
        for block in range(blocks)))
    return sums.groupBy(row_col).agg(*(F.sum(name).alias(name) for name in ("n_links", "n_best", "count_sum")))


def alignment_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the tokens of two tokenizers match in every document, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_texts(read_table(spark, source_dir, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups"), "aligned")
    found = aligned.join(link_support(aligned, "row"), "row", "left")
    sums = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", *sums, "groups_sha256")
