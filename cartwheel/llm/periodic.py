"""Periodic runs of words: text that repeats itself at once, and what is left without the repeats.

Factors of one, two, four ... words get names, so that equal factors of a text have equal
names; each name comes from those of its two halves.  Where a factor recurs at a distance of
about its own length, neighbouring factors do so at the same distance for as long as the text
is periodic: such progressions give the period and both ends of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
TEXTS_AT_ONCE = 500
#: Characters that separate words besides the space.
WHITE = "\t\n\v\f\r"
RUNS = "array<struct<start: int, length: int, period: int>>"


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS) -> np.ndarray:
    """All runs of many texts at once, one a row: first word, length, smallest period.

    ``words`` numbers the words of all texts, text k from ``bounds[k]`` to ``bounds[k + 1]``.
    A run is as long as it can be, at least ``min_words`` words and ``min_periods`` (3 or
    more) times its period.  Rows are in order of their start, then period.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[text + 1]
    names = np.full(len(words), -1)
    place = np.arange(len(words))
    name = np.unique(text * (words.max(initial=0) + 1) + words, return_inverse=True)[1]
    length, found = 1, [np.empty((0, 3), np.int64)]
    while len(place):
        order = np.argsort(name, kind="stable")
        before, after = order[:-1], order[1:]
        same = name[before] == name[after]
        before, after = before[same], after[same]
        gap = np.zeros(len(place), np.int64)  # how far on the same factor comes next
        gap[before] = place[after] - place[before]
        # longer periods show with longer factors, shorter ones did with shorter factors
        near = np.flatnonzero((gap > length // 2) & (gap <= length))
        if len(near):
            starts, period = place[near], gap[near]
            breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(period) != 0))
            first, last = np.append(0, breaks + 1), np.append(breaks, len(near) - 1)
            period = period[first]
            found.append(np.stack([starts[first], starts[last] - starts[first] + length + period, period], axis=1))
        again = np.zeros(len(place), bool)
        again[before] = again[after] = True
        names[place] = np.where(again, name, -1)
        place = place[again]
        place = place[place + 2 * length <= end[place]]
        left, right = names[place], names[place + length]
        place, left, right = place[right >= 0], left[right >= 0], right[right >= 0]
        name = np.unique(left * len(words) + right, return_inverse=True)[1]
        length *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _split_words(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, and where each text's begin and end."""
    for mark in WHITE:
        texts = pc.replace_substring(texts, mark, " ")
    lists = pc.split_pattern(texts, " ")
    words = lists.flatten()
    full = pc.not_equal(words, "")
    bounds = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    return words.filter(full).dictionary_encode(), bounds


def _collapse(min_words: int, min_periods: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                words, bounds = _split_words(pc.fill_null(part["text"], ""))
                runs = find_runs(words.indices.to_numpy().astype(np.int64), bounds, min_words, min_periods)
                covered = np.zeros(len(words) + 1, np.int64)  # changes in the number of repeats that hold a word
                np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
                np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(covered)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(kept)])[bounds]
                rest = words.filter(pa.array(kept)).dictionary_decode()
                of = np.searchsorted(runs[:, 0], bounds)
                runs[:, 0] -= np.repeat(bounds[:-1], np.diff(of))
                fields = pa.StructArray.from_arrays([pa.array(runs[:, k], pa.int32()) for k in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(of, pa.int32()), fields),
                     pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), rest), " ")],
                    ["id", "n_words", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``id, n_words, runs, collapsed``: every text's periodic runs, and the text with one period of each.

    ``runs`` gives first word, length in words and smallest period, by start, then period.
    ``collapsed`` joins with single spaces the words outside all runs and those of the first
    period of a run, unless another run repeats them.  Null and empty texts have no words
    and an empty ``collapsed``.  Null and repeated ids are kept as they come.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_collapse(min_words, min_periods), f"id {kind}, n_words long, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with most periods, and digests of runs and collapsed text.

    Of runs with equally many periods the first counts, then that with the shortest period;
    its columns are null where there is no run.
    """
    most = F.expr("reduce(runs, get(runs, 0), (best, run) -> "
                  "if(bigint(run.length) * best.period > bigint(best.length) * run.period, run, best))")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("most", most).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"most.{name}").cast("long").alias(name) for name in ("start", "length", "period")),
        F.expr("1000L * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
