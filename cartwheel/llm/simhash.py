"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints that
differ in few bits must agree on whole blocks of bits, so only those that share
blocks meet in a tile; there the fingerprints are stored as bit planes, one machine
word holding one bit of 64 fingerprints, and carry-save counters add up 64 distances
at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.components import connected_components, local_roots
from cartwheel.llm.tables import read_table, stored
from cartwheel.llm.tiles import tiled

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BITS = 64
#: Blocks of a fingerprint that two near ones are required to share.
SHARED_BLOCKS = 2
#: Bit planes after which finished blocks are given up.
CHECK_EVERY = 8
ROWS_AT_ONCE = 512

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
ALL_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit number; 0 where it has no words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` (signed long with the same bits) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def near_matrix(values: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query index, value index) of fingerprints that differ in at most ``radius`` bits.

    ``values`` are laid out as bit planes.  A counter that starts ``radius + 1`` below its
    overflow gets one plane after the other; a pair whose counter has overflowed is too
    far apart, and a word whose 64 pairs all are is dropped from the following planes.
    """
    words = -(-len(values) // BITS)
    padded = np.concatenate([values, np.zeros(words * BITS - len(values), np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)  # bit, word
    flips = np.where((queries[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1), ALL_ONES, np.uint64(0))
    query, word = (x.ravel() for x in np.indices((len(queries), words)))
    size = int(radius + 1).bit_length()
    start = (1 << size) - (radius + 1)
    counters = [np.full(len(query), ALL_ONES if start >> k & 1 else np.uint64(0)) for k in range(size)]
    far = np.zeros(len(query), np.uint64)
    whole = len(query) == len(queries) * words
    for bit in range(BITS):
        if whole:
            carry = (flips[bit][:, None] ^ planes[bit][None, :]).ravel()
        else:
            carry = flips[bit][query] ^ planes[bit][word]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        far |= carry
        if bit % CHECK_EVERY == CHECK_EVERY - 1:
            open_ = far != ALL_ONES
            if open_.sum() < 0.7 * len(open_):
                query, word, far, whole = query[open_], word[open_], far[open_], False
                counters = [c[open_] for c in counters]
    near = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(near)
    column = word[at] * BITS + bit
    real = column < len(values)
    return query[at][real], column[real]


def _link_tile(radius: int):
    def run(tile: pa.Table) -> pa.Table:
        ids, values = tile["id"], tile["fingerprint"].to_numpy().view(np.uint64)
        values, first = np.unique(values, return_index=True)  # a row may meet others on several blocks
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for k in range(0, len(values), ROWS_AT_ONCE):
            i, j = near_matrix(values, values[k:k + ROWS_AT_ONCE], radius)
            keep = i + k < j
            left.append(i[keep] + k)
            right.append(j[keep])
        root = local_roots(len(values), np.concatenate(left), np.concatenate(right))
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids.take(pa.array(first[moved])), "b": ids.take(pa.array(first[root[moved]]))})
    return run


def near_links(classes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all ``id``s whose distinct ``fingerprint``s lie within the distance.

    A group of near fingerprints comes back as a tree, never as all of its pairs.
    """
    count = max_distance + SHARED_BLOCKS
    cuts = [round(k * BITS / count) for k in range(count + 1)]

    def block(k: int):
        width = cuts[k + 1] - cuts[k]
        return F.shiftrightunsigned("fingerprint", cuts[k]).bitwiseAND(F.lit((1 << width) - 1).cast("long")), width

    keys = []
    for number, chosen in enumerate(combinations(range(count), SHARED_BLOCKS)):
        key = F.lit(number).cast("long")
        for value, width in map(block, chosen):
            key = F.shiftleft(key, width).bitwiseOR(value)
        keys.append(key)
    rows = classes.select("id", "fingerprint", F.explode(F.array(*keys)).alias("shared"))
    kind = classes.schema["id"].dataType.simpleString()
    return (tiled(rows, "shared", "fingerprint", classes.count() * len(keys))
            .select("tile", "id", "fingerprint").groupBy("tile")
            .applyInArrow(_link_tile(max_distance), f"a {kind}, b {kind}"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``id, fingerprint, component`` for every row of ``docs``.

    The component is the smallest id reachable over fingerprints that differ in at most
    ``max_distance`` bits.  Equal fingerprints form one class before any comparison.
    Null and empty texts have fingerprint 0 and are linked like any other.  A row with a
    null id is fingerprinted but represents no class; it gets the component of its
    fingerprint, or null if no row with an id is near.  Repeated rows come back as often
    as they came in.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = stored(prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), "classes")
    groups = connected_components(near_links(classes, max_distance))
    named = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component"))
    return prints.join(named, "fingerprint", "left").select("id", "fingerprint", "component")


def near_duplicate_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, source_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near documents, that with the smallest ``doc_id``; all columns stay.

    Rows are numbered, so that one row stays also where ids are repeated; a row with a null
    id stays only if its group has no other.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.select(F.struct("*").alias("doc"), key.alias("key")), "rows")
    groups = simhash_groups(rows, "key", "doc.text", shingle_words, max_distance)
    dropped = groups.where("id <> component").select("id.row")
    return rows.join(dropped, rows["key.row"] == dropped["row"], "left_anti").select("doc.*")
