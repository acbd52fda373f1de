"""Toxicity scores from a factorization machine over hashed terms.

Linear weights see one term at a time.  The machine also gives every term a short vector
and adds the products of all pairs' vectors, so it learns that an insult weighs more beside
a mention of a group, or that two harmless words are harmful together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.tables import read_table, stored

TERM_BITS = 22
#: Besides each word its first letters are terms, so that inflected forms share what is learnt.
STEM_LENGTHS = (4, 5)
#: Labelled rows to learn from at most, per label.
SAMPLE_ROWS = 10_000
#: What tells the texts to learn from apart, and their order.
SAMPLE_KEY = ["toxic", "hash", "size"]
#: Terms are used if their share of toxic rows is off by more standard deviations than chance explains.
MIN_DEVIATIONS = 4.5
#: Pairs are tried among so many terms, so many rows at a time; there are many pairs, so they must be further off.
PAIR_TERMS = 1000
PAIR_ROWS = 2000
PAIR_DEVIATIONS = 7
FACTORS = 4
EPOCHS = 12
BATCH_ROWS = 256
RATE = 0.1
CACHED_WORDS = 300_000
#: A-Z to lower case; ASCII characters other than letters and digits separate words.
CLEAN = {c: chr(c).lower() if chr(c).isalnum() else " " for c in range(128)}


class Terms:
    """Hashed terms of texts; a term counts once per text."""

    def __init__(self) -> None:
        self.words: dict[str, tuple[int, ...]] = {}

    def of(self, text: str | None) -> np.ndarray:
        """Sorted distinct term numbers."""
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        words, found = set((text or "").translate(CLEAN).split()), []
        for word in words:
            terms = self.words.get(word)
            if terms is None:
                parts = [word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) > n)]
                terms = tuple(xxhash.xxh32_intdigest(part) >> 32 - TERM_BITS for part in parts)
                self.words[word] = terms
            found.extend(terms)
        return np.unique(np.array(found, np.int32))


@dataclass
class FactorizationMachine:
    """Weights of the terms that told the labels apart in training; all others count nothing."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def score(self, terms: np.ndarray) -> float:
        """Probability that a text with these terms is toxic."""
        at = np.searchsorted(self.terms, terms)
        at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == terms] if len(self.terms) else at[:0]
        own = self.factors[at]
        total = self.bias + self.weights[at].sum() + 0.5 * ((own.sum(axis=0) ** 2).sum() - (own ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def harmful_together(terms: np.ndarray, sizes: np.ndarray, labels: np.ndarray, counts: np.ndarray,
                     toxic: np.ndarray) -> np.ndarray:
    """Terms with a partner beside which texts are toxic more or less often than the two alone explain.

    ``terms`` lists the terms of all rows, ``sizes[k]`` of them in row k.  Pairs are counted
    among the ``PAIR_TERMS`` terms found in most rows.
    """
    common = np.argsort(-counts, kind="stable")[:PAIR_TERMS]
    place = np.full(len(counts), -1)
    place[common] = np.arange(len(common))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    both, bad = np.zeros((2, len(common), len(common)), np.float32)
    for begin in range(0, len(sizes), PAIR_ROWS):
        end = min(begin + PAIR_ROWS, len(sizes))
        column = place[terms[ends[begin]:ends[end]]]
        row = np.repeat(np.arange(end - begin), sizes[begin:end])
        table = np.zeros((end - begin, len(common)), np.float32)
        table[row[column >= 0], column[column >= 0]] = 1
        both += table.T @ table
        marked = table[labels[begin:end] == 1]
        bad += marked.T @ marked
    share, alone = labels.mean(), toxic[common] / counts[common]
    expected = np.clip(alone[:, None] + alone - share, 0, 1)
    off = np.abs(bad - both * expected) > PAIR_DEVIATIONS * np.sqrt(both * share * (1 - share))
    np.fill_diagonal(off, False)
    return common[off.any(axis=1)]


def learn(rows: list[np.ndarray], labels: np.ndarray, factors: int = FACTORS, epochs: int = EPOCHS) -> FactorizationMachine:
    """Fit by mini-batches of balanced log loss with per-weight step sizes; always the same for the same rows.

    Without rows of both labels there is nothing to tell apart, and every text scores the
    share of toxic rows (0 without any rows).
    """
    share = float(labels.mean()) if len(labels) else 0.0
    sizes = np.array([len(row) for row in rows], np.int64)
    flat = np.concatenate(rows) if len(rows) else np.empty(0, np.int32)
    if share in (0.0, 1.0):
        return FactorizationMachine(flat[:0], np.zeros(0), np.zeros((0, factors)), 30.0 if share else -30.0)
    terms, at, counts = np.unique(flat, return_inverse=True, return_counts=True)
    toxic = np.bincount(at, np.repeat(labels, sizes), len(terms))
    chance = counts * share * (1 - share) * np.maximum(len(rows) - counts, 1) / max(len(rows) - 1, 1)
    tied = np.abs(toxic - counts * share) > MIN_DEVIATIONS * np.sqrt(chance)
    tied[harmful_together(at, sizes, labels, counts, toxic)] = True
    terms = terms[tied]
    kept = np.isin(flat, terms)
    flat = np.searchsorted(terms, flat[kept])
    row_of = np.repeat(np.arange(len(rows)), sizes)[kept]
    starts = np.searchsorted(row_of, np.arange(len(rows) + 1))
    rng = np.random.default_rng(0)
    w, v, bias = np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), factors)), 0.0
    steps_w, steps_v, step_b = np.full(len(terms), 1e-3), np.full((len(terms), factors), 1e-3), 1e-3
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // BATCH_ROWS)):
            at = np.concatenate([flat[starts[k]:starts[k + 1]] for k in batch])
            of = np.repeat(np.arange(len(batch)), starts[batch + 1] - starts[batch])
            used, at = np.unique(at, return_inverse=True)
            own = v[used][at]
            sums = np.stack([np.bincount(of, own[:, k], len(batch)) for k in range(factors)], axis=1)
            squares = np.bincount(of, (own ** 2).sum(axis=1), len(batch))
            total = bias + np.bincount(of, w[used][at], len(batch)) + 0.5 * ((sums ** 2).sum(axis=1) - squares)
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[batch]) * weight[batch] / len(batch)
            slope = np.bincount(at, error[of], len(used))
            pull = (sums[of] - own) * error[of][:, None]
            slopes = np.stack([np.bincount(at, pull[:, k], len(used)) for k in range(factors)], axis=1)
            steps_w[used] += slope ** 2
            steps_v[used] += slopes ** 2
            step_b += error.sum() ** 2
            w[used] -= RATE * slope / np.sqrt(steps_w[used])
            v[used] -= RATE * 0.2 * slopes / np.sqrt(steps_v[used])
            bias -= RATE * error.sum() / np.sqrt(step_b)
    return FactorizationMachine(terms, w, v, bias)


def _find_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms = Terms()
    for batch in batches:
        rows = [terms.of(text.as_py()) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in SAMPLE_KEY), pa.array([r.tobytes() for r in rows], pa.binary())], [*SAMPLE_KEY, "terms"])


def sample_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``toxic, hash, size, text``: the distinct texts of each label with the smallest hashes.

    Only ids, hashes and sizes are joined with the labels; the texts of the picked rows,
    whose number is bounded, come from a second scan.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).select(
        "id", F.xxhash64("text").alias("hash"), F.coalesce(F.length("text"), F.lit(-1)).alias("size"), "text")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    keys = stored(texts.drop("text").join(known, "id").select(*SAMPLE_KEY).distinct(), "labelled-texts")
    clean, toxic = (keys.where(F.col("toxic") == label).orderBy("hash", "size").limit(sample_rows) for label in (0, 1))
    return texts.join(F.broadcast(clean.union(toxic)), ["hash", "size"]).select(*SAMPLE_KEY, "text").dropDuplicates(SAMPLE_KEY)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Learn from at most ``sample_rows`` texts of each label (0 and 1), picked by their hash.

    ``labels`` names rows of ``docs`` by ``id_col``.  Rows with another or no label, or
    without an id, are passed over; a null text has no terms.
    """
    sample = (sample_texts(docs, labels, id_col, text_col, label_col, sample_rows)
              .mapInArrow(_find_terms, "toxic int, hash long, size int, terms binary").toArrow()
              .sort_by([(c, "ascending") for c in SAMPLE_KEY]))
    return learn([np.frombuffer(terms, np.int32) for terms in sample["terms"].to_pylist()], sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` of every row: the probability, from 0 to 1, that its whole text is toxic.

    A null or empty text gets the score of a text without known terms.  Null ids and
    repeated rows are kept as they come.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in batches:
            scores = [model.score(terms.of(text.as_py())) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in batches:
            yield batch.filter(pa.array([model.score(terms.of(text.as_py())) < threshold for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id"):
    """One document in five is never learnt from: crc32 of the id's digits, modulo 5, is 0."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def learn_from_tables(spark: SparkSession, source_dir: str) -> FactorizationMachine:
    """The model of the labelled documents that are not held out."""
    labels = (read_table(spark, source_dir, "labels").where("toxic is not null").where(~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return fit_toxicity(read_table(spark, source_dir, "documents"), labels)


def toxicity_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, source_dir, "documents")
    scores = score_toxicity(docs, learn_from_tables(spark, source_dir))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
