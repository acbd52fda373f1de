"""Removing repeated byte strings by sorting those around shared triggers.

A rolling hash over short byte strings sets triggers: the smallest hash in every window
of ``MIN_BYTES`` bytes.  The triggers cut the corpus into phrases that overlap by less
than a window, so equal long strings are parsed alike wherever they stand.  Phrases whose
trigger occurs once need no further look.  In the rest all windows are sorted, trigger by
trigger, which brings equal strings together in corpus order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.repeats import Units, covered, gram_hashes, mixed, smallest_in_reach, unpacked, with_repeats
from cartwheel.llm.tables import read_table

MIN_BYTES = 100
TRIGGER_BYTES = 20


def _byte_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def byte_units(length: int = MIN_BYTES) -> Units:
    """Bytes as units; a window's anchor is its smallest trigger."""
    trigger = min(TRIGGER_BYTES, length)

    def anchors(codes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = gram_hashes(mixed(codes + np.uint64(1)), trigger)
        at = smallest_in_reach(hashes, length - trigger + 1)
        return at, hashes[at]

    return Units(length, 1, _byte_codes, anchors)


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            for packed, repeats in zip(batch["packed"], batch["repeats"]):
                codes = _byte_codes(unpacked(packed.as_py()))
                gone = covered(repeats.as_py(), length, len(codes))
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                for column, value in zip(out, (len(codes), int(gone.sum()), spans, codes[~gone].tobytes())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte of a string of ``min_bytes`` bytes that also starts earlier.

    Earlier means a smaller id, or the same document and a smaller start; strings never
    cross documents and are judged on the texts as given.  Returns ``id, n_bytes,
    n_removed, n_spans, kept`` (the remaining bytes; they need not be valid UTF-8).
    Null texts are empty.  Rows with a null id come back whole and remove nothing
    elsewhere.  Rows with the same id and text are the same document and lose the same
    bytes; different texts under one id are different documents, in an order that their
    content decides.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return with_repeats(texts, byte_units(min_bytes)).mapInArrow(
        _cut(min_bytes), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document keeps after repeated strings of 100 bytes are removed."""
    kept = drop_repeated_bytes(read_table(spark, source_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
