"""Cleaning a text corpus for training: from raw documents to token ids.

Each stage takes what the one before it kept.  Toxic documents go first; lines that many
documents share are dropped; of near duplicates one document stays; documents that hold
benchmark text go; the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.bpe import encode_texts, rank_file
from cartwheel.llm.contamination import drop_contaminated
from cartwheel.llm.lines import without_common_lines
from cartwheel.llm.simhash import keep_one_per_group
from cartwheel.llm.tables import read_table, stored
from cartwheel.llm.toxicity import drop_toxic, learn_from_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from the labelled ones does not call toxic."""
    return drop_toxic(docs, learn_from_tables(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that three or more of them share."""
    kept = without_common_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    encoded = encode_texts(docs, rank_file())
    return encoded.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_common_lines),
    ("near-duplicate documents", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
