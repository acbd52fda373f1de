"""Removing lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.tables import read_table, stored

MIN_CHARS = 20
MIN_DOCS = 3
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def line_hashes(text: str | None, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """Per line the 128-bit hash of its normalised form, or None where that is too short to count."""
    keys = ((text or "").encode().translate(LOWER).split(b"\n"))
    stripped = (key.strip() for key in keys)
    return [xxhash.xxh3_128_digest(key) if len(key) >= min_chars and
            (key.isascii() or len(key.decode()) >= min_chars) else None for key in stripped]


def _explode(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, docs = [], []
            for number, text in enumerate(batch["text"]):
                own = set(line_hashes(text.as_py(), min_chars)) - {None}
                lines.extend(own)
                docs.append(len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines, pa.binary()), batch["id"].take(pa.array(np.repeat(np.arange(len(docs)), docs)))],
                ["line", "id"])
    return run


def _kept_lines(text: str | None, common: list[bytes] | None, min_chars: int) -> tuple[int, list[str]]:
    lines = (text or "").split("\n")
    if not common:
        return len(lines), lines
    gone = set(common)
    return len(lines), [line for line, key in zip(lines, line_hashes(text, min_chars)) if key not in gone]


def _reassemble(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, dropped, kept = [], [], []
            for text, common in zip(batch["text"], batch["common"]):
                size, lines = _kept_lines(text.as_py(), common.as_py(), min_chars)
                sizes.append(size)
                dropped.append(size - len(lines))
                kept.append("\n".join(lines))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_lines", "n_dropped", "kept"])
    return run


def common_lines(texts: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``id, common``: hashes of the lines that a document of ``texts`` (``id, text``) is to lose.

    A line counts once per document.  Counts are combined on each executor before they are
    shuffled, so a line that very many documents hold is no hot spot.
    """
    kind = texts.schema["id"].dataType.simpleString()
    lines = texts.where("id is not null").mapInArrow(_explode(min_chars), f"line binary, id {kind}")
    # read from files, the counts are a plain join side: adaptive execution can split the rows of a very common line
    often = stored(lines.groupBy("line").agg(F.count_distinct("id").alias("documents"), F.max("id").alias("home"))
                   .where(F.col("documents") >= min_docs).select("line", "home"), "lines")
    return lines.join(often, "line").where("id < home").groupBy("id").agg(F.collect_set("line").alias("common"))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, but for those of the largest id.

    Lines are compared without surrounding white space and with A-Z lower-cased; shorter
    ones than ``min_chars`` characters always stay.  Returns ``id, n_lines, n_dropped,
    kept``, the remaining lines in their order.  A null or empty text is one empty line.
    Rows with a null id keep all lines and don't count as documents.  Rows that repeat an
    id count as one document and are treated alike.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(common_lines(texts, min_chars, min_docs), "id", "left").select("id", "text", "common").mapInArrow(
        _reassemble(min_chars), f"id {kind}, n_lines long, n_dropped long, kept string")


def without_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with its own columns, the common lines taken out of ``text``; null texts stay null."""
    columns = docs.columns
    extra = max(columns, key=len) + "_"  # longer than any of their names, so it is none of them

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if text.as_py() is None else "\n".join(_kept_lines(text.as_py(), common.as_py(), min_chars)[1])
                     for text, common in zip(batch["text"], batch[extra])]
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield batch.select(columns)

    found = common_lines(docs.select(F.col("doc_id").alias("id"), "text"), min_chars, min_docs)
    return (docs.join(found, docs["doc_id"] == found["id"], "left").select(*(docs[c] for c in docs.columns), found["common"].alias(extra))
            .mapInArrow(run, docs.schema))


def common_lines_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document keeps after lines found in three or more documents are dropped."""
    kept = drop_common_lines(read_table(spark, source_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
