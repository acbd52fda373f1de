"""Finding every passage of a given length that also starts earlier in the corpus.

A document is a sequence of units (bytes or words).  Every window of ``length`` units
belongs to one anchor inside it, chosen from the window's own content, so equal windows
have equal anchors.  The job then needs no shuffle of all windows:

1. anchors are counted over the corpus; one that occurs once proves its windows unique;
2. documents send the passages around the remaining anchors to the anchor's task;
3. there the windows are sorted, equal ones stand together, and all but the earliest
   (smallest id, then smallest start) are reported.

Only step 3 decides, by comparing the windows themselves.

Rows with the same id and text are one document, which is compared once.  Different texts
under one id are documents of their own, told apart and ordered by ``version``, a hash of
the text; it is 0 where an id has one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F

from cartwheel.llm.tables import stored

#: Units of text that are handled at once when anchors are looked for.
CHUNK_UNITS = 1 << 18
#: Bytes of passages that are sorted at once.
SORT_BYTES = 1 << 20
#: An anchor with more occurrences is dealt out by its single windows instead.
HOT_ANCHOR = 20_000

#: Odd constants of a 64-bit finaliser that spreads every input bit.
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def gram_hashes(codes: np.ndarray, length: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Rolling hash of every run of ``length`` codes, built up from runs of powers of two."""
    power, size, result, covered = codes, 1, None, 0
    while True:
        if length & size:
            if result is None:
                result, covered = power, size
            else:
                n = len(codes) - covered - size + 1
                result = result[:max(n, 0)] * np.uint64(pow(base, size, 1 << 64)) + power[covered:covered + max(n, 0)]
                covered += size
        if covered == length:
            return mixed(result)
        n = max(len(power) - size, 0)
        power = power[:n] * np.uint64(pow(base, size, 1 << 64)) + power[size:size + n]
        size *= 2


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """For every position the position of the smallest of the ``reach`` values from it on.

    Values are compared by their upper 32 bits; the leftmost wins a tie.
    """
    low = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    size = 1
    while 2 * size <= reach:
        low = np.minimum(low[:-size], low[size:]) if len(low) > size else low[:0]
        size *= 2
    rest = reach - size
    if rest:
        low = np.minimum(low[:-rest], low[rest:]) if len(low) > rest else low[:0]
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


@dataclass(frozen=True)
class Units:
    """How texts are cut into units, and how windows choose their anchors.

    ``codes`` turns a text into an array with one code per unit, of which the first ``width``
    bytes are compared.  ``anchors``
    gets the codes of several documents in a row with each unit's document number and
    returns, per window start, the anchor's position and its 64-bit key; windows that
    reach past a document's end may hold anything.
    """

    length: int
    width: int
    codes: Callable[[str], np.ndarray]
    anchors: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _anchored_runs(codes: list[np.ndarray], units: Units) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: document number, first window, number of windows, key."""
    found = [(np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)]
    chunk: list[int] = []
    size = 0
    for number, own in enumerate([*codes, None]):
        if own is None or size + len(own) > CHUNK_UNITS:
            if size:
                found.append(_chunk_runs(codes, np.array(chunk), units))
            chunk, size = [], 0
        if own is not None and len(own) >= units.length:
            chunk.append(number)
            size += len(own)
    return tuple(np.concatenate(x) for x in zip(*found))


def _chunk_runs(codes: list[np.ndarray], numbers: np.ndarray, units: Units) -> tuple[np.ndarray, ...]:
    lengths = np.array([len(codes[k]) for k in numbers])
    starts = np.cumsum(lengths) - lengths
    of = np.repeat(np.arange(len(numbers)), lengths)
    at, key = units.anchors(np.concatenate([codes[k] for k in numbers]), of)
    windows = np.flatnonzero((starts + lengths)[of[:len(at)]] - np.arange(len(at)) >= units.length)
    at, key, of = at[windows], key[windows], of[windows]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (of[1:] != of[:-1])]))
    count = np.diff(np.append(first, len(windows)))
    return numbers[of[first]], windows[first] - starts[of[first]], count, key[first]


def _find_anchors(units: Units):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, first, count, key = _anchored_runs([units.codes(t or "") for t in batch["text"].to_pylist()], units)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), *(batch[c].take(pa.array(doc)) for c in ("id", "version")),
                 pa.array(first), pa.array(count.astype(np.int32))], ["key", "id", "version", "first", "windows"])
    return run


def _send_passages(units: Units):
    """Passages around repeated anchors; of equal ones in a batch only the earliest is sent in full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.greater(pc.list_value_length(batch["marks"]), 0), False))
            batch = batch.take(pc.sort_indices(batch, [("id", "ascending"), ("version", "ascending")]))
            seen: set[bytes] = set()
            rows: tuple[list, ...] = ([], [], [], [], [])
            for number, text in enumerate(batch["packed"]):
                codes = units.codes(unpacked(text.as_py()))
                width, data = units.width, codes.view(np.uint8).reshape(len(codes), -1)[:, :units.width].tobytes()
                marks = batch["marks"][number].values
                columns = [marks.field(c).to_pylist() for c in ("first", "windows", "key", "hot")]
                for first, windows, key, hot in sorted(set(zip(*columns))):  # each copy of the row has left its marks
                    for start, count in ([(first + k, 1) for k in range(windows)] if hot else [(first, windows)]):
                        span = data[start * width:(start + count - 1 + units.length) * width]
                        known = span in seen
                        seen.add(span)
                        if known or hot:
                            key = xxhash.xxh64_intdigest(span, start if known else 0) - (1 << 63)
                        for column, value in zip(rows, (key, number, start, count, None if known else span)):
                            column.append(value)
                    if len(rows[0]) > 50_000:
                        yield _passages(batch, rows)
                        rows = ([], [], [], [], [])
            yield _passages(batch, rows)
    return run


def _passages(batch: pa.RecordBatch, rows: tuple[list, ...]) -> pa.RecordBatch:
    key, number, start, count, span = rows
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), *(batch[c].take(pa.array(number, pa.int64())) for c in ("id", "version")),
         pa.array(start, pa.int64()), pa.array(count, pa.int32()), pa.array(span, pa.binary())],
        ["key", "id", "version", "first", "windows", "span"])


def _compare_passages(length: int, width: int):
    """Runs of windows that an earlier window equals; rows arrive sorted by key, id, version and start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        size = 0
        for batch in batches:
            known = pc.is_null(batch["span"])
            yield batch.filter(known).select(["id", "version", "first", "windows"])
            batch = batch.filter(pc.invert(known))
            if not len(batch):
                continue
            keys = batch["key"].to_numpy()
            cuts = np.flatnonzero(np.concatenate([[keys[0] != last], keys[1:] != keys[:-1]]))
            ends = np.cumsum(pc.binary_length(batch["span"]).to_numpy(zero_copy_only=False))
            begin = 0
            for cut in cuts:
                if size + (ends[cut - 1] if cut else 0) - (ends[begin - 1] if begin else 0) >= SORT_BYTES:
                    yield from repeated([*held, batch.slice(begin, cut - begin)], length, width)
                    held, size, begin = [], 0, int(cut)
            held.append(batch.slice(begin))
            size += int(ends[-1] - (ends[begin - 1] if begin else 0))
            last = keys[-1]
        yield from repeated(held, length, width)
    return run


def repeated(pieces: list[pa.RecordBatch], length: int, width: int) -> Iterator[pa.RecordBatch]:
    """Sort all windows of the passages; report those after the first of each run of equal ones."""
    table = pa.Table.from_batches(pieces).combine_chunks() if pieces else None
    if not table:
        return
    first_of: dict[bytes, int] = {}
    spans = table["span"].to_pylist()
    fresh = np.array([first_of.setdefault(span, k) == k for k, span in enumerate(spans)])
    yield from table.filter(pa.array(~fresh)).select(["id", "version", "first", "windows"]).to_batches()
    rows = np.flatnonzero(fresh)
    counts = table["windows"].to_numpy()[rows].astype(np.int64)
    data = b"".join(spans[k] for k in rows)
    begins = np.cumsum(counts + length - 1) - (counts + length - 1)
    of = np.repeat(np.arange(len(rows)), counts)
    inside = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    every = np.ndarray((len(data) // width - length + 1,), f"S{length * width}", data, strides=(width,))
    windows = every[begins[of] + inside]
    order = np.argsort(windows, kind="stable")
    windows = windows[order]
    again = np.zeros(len(order), bool)
    again[order[1:]] = windows[1:] == windows[:-1]
    hits = np.flatnonzero(again)
    if len(hits):
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(hits) != 1) | (np.diff(of[hits]) != 0)]))
        run = hits[starts]
        yield pa.RecordBatch.from_arrays(
            [*(table[c].combine_chunks().take(pa.array(rows[of[run]])) for c in ("id", "version")),
             pa.array(table["first"].to_numpy()[rows[of[run]]] + inside[run]),
             pa.array(np.diff(np.append(starts, len(hits))).astype(np.int32))], ["id", "version", "first", "windows"])


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor().compress
    for batch in batches:
        packed = [press((text.as_py() or "").encode()) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["version"], pa.array(packed, pa.binary())], ["id", "version", "packed"])


def unpacked(packed: bytes) -> str:
    """A text as it was before it was packed for the shuffle."""
    return zstandard.decompress(packed).decode()


def with_repeats(docs: DataFrame, units: Units) -> DataFrame:
    """``id, packed, repeats`` of ``docs`` (``id, text``): runs of window starts that repeat earlier text.

    ``packed`` is the compressed text (see ``unpacked``).  ``repeats`` is an array of ``first`` (unit position) and ``windows`` (consecutive
    window starts), null where nothing repeats.
    """
    kind = docs.schema["id"].dataType.simpleString()
    several = stored(docs.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("several")), "ids")
    docs = docs.join(several, "id", "left").select(
        "id", F.when(F.col("several"), F.xxhash64("text")).otherwise(F.lit(0).cast("long")).alias("version"), "text")
    own = ["id", "version"]
    anchors = docs.where("id is not null").mapInArrow(
        _find_anchors(units), f"key long, id {kind}, version long, first long, windows int")
    # read from files, the counts are a plain join side: adaptive execution can split the rows of a very common anchor
    counts = stored(anchors.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1"), "anchors")
    marks = (anchors.join(counts, "key")
             .select(*own, F.struct("first", "windows", "key", (F.col("times") > HOT_ANCHOR).alias("hot")).alias("mark"))
             .groupBy(own).agg(F.collect_list("mark").alias("marks")))
    # both joins below use this one shuffle of the texts
    docs = docs.mapInArrow(_pack_texts, f"id {kind}, version long, packed binary").repartition(*own)
    found = (docs.dropDuplicates(own).join(marks, own, "left").select(*own, "packed", "marks")
             .mapInArrow(_send_passages(units), f"key long, id {kind}, version long, first long, windows int, span binary")
             .repartition("key").sortWithinPartitions("key", *own, "first")
             .mapInArrow(_compare_passages(units.length, units.width), f"id {kind}, version long, first long, windows int")
             .groupBy(own).agg(F.collect_list(F.struct("first", "windows")).alias("repeats")))
    return docs.join(found, own, "left").select("id", "packed", "repeats")


def covered(repeats: list[dict] | None, length: int, size: int) -> np.ndarray:
    """Which of ``size`` units the reported windows cover."""
    steps = np.zeros(size + 1, np.int64)
    for run in repeats or ():
        steps[min(run["first"], size)] += 1
        steps[min(run["first"] + run["windows"] - 1 + length, size)] -= 1
    return np.cumsum(steps[:-1]) > 0
