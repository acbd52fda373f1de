"""Token ids of words, encoded once each and kept in flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stands between distinct words while they leave Arrow.
BREAK = "\x1f"
#: White space in Unicode and ASCII, as Arrow's patterns write it.
WHITE_SPACE = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def cut_some(lists: pa.ListArray, texts: pa.StringArray, pattern: str, cut: Callable[[str], list[str]]) -> pa.ListArray:
    """``lists`` with the words of those texts that match ``pattern`` replaced by what ``cut`` gives."""
    chosen = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    if not chosen.any():
        return lists
    own = pa.array([cut(texts[k].as_py()) for k in np.flatnonzero(chosen).tolist()], lists.type)
    places = np.where(chosen, len(texts) + np.cumsum(chosen) - 1, np.arange(len(texts)))
    return pa.concat_arrays([lists, own]).take(pa.array(places))


class WordIds:
    """Encodes lists of words, remembering the ids of those seen before.

    ``encode_words`` gives the ids of distinct new words.  Once ``limit`` words are known,
    only the quarter met in most batches is kept, so memory is bounded and common words
    are not encoded again.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[Sequence[int]]], limit: int):
        self.encode_words, self.limit = encode_words, limit
        self.numbers: dict[str, int] = {}
        self.pool = np.empty(0, np.int32)  # ids of all known words, one after the other
        self.ends = np.zeros(1, np.int64)  # where the ids of word n end, at n + 1
        self.batches = np.empty(0, np.int32)  # in how many batches word n was met

    def _gather(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words with these numbers, and where each word's end."""
        begins = self.ends[words]
        sizes = self.ends[words + 1] - begins
        after = np.cumsum(sizes)
        return self.pool[np.repeat(begins - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)], after

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self.batches, kind="stable")[:self.limit // 4])
        names = list(self.numbers)
        self.numbers = {names[k]: n for n, k in enumerate(kept.tolist())}
        self.pool, after = self._gather(kept)
        self.ends = np.concatenate([[0], after])
        self.batches = self.batches[kept]

    def _find(self, words: list[str]) -> np.ndarray:
        """Numbers of distinct words; new ones are encoded."""
        if len(self.numbers) > self.limit:
            self._forget()
        new = [word for word in words if word not in self.numbers]
        if new:
            ids = self.encode_words(new)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(ids), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64))])
            self.batches = np.concatenate([self.batches, np.zeros(len(new), np.int32)])
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.batches[found] += 1
        return found

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given as lists of words, and where each text's begin and end."""
        words = texts.flatten().dictionary_encode()
        distinct = words.dictionary
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct), BREAK)[0].as_py()
        names = joined.split(BREAK)
        if len(names) != len(distinct):  # a word holds the mark, or there are none
            names = distinct.to_pylist()
        ids, after = self._gather(self._find(names)[words.indices.to_numpy()])
        return ids, np.concatenate([[0], after])[texts.offsets.to_numpy() - texts.offsets[0].as_py()]
