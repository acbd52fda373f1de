"""Finding benchmark text in documents with a prefix-filtered set join of word shingles.

Every benchmark item is cut into windows of consecutive words.  A document that contains a
window contains all of its shingles, so it is enough to join on one of them: the one that is
rarest in the corpus.  The place of that shingle within the window fixes where the window must
begin and end in the document, and only those places are compared word by word, where the
document is read: texts are never shuffled.  Everything is DataFrame functions; no Python runs
on the executors.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cartwheel.llm.tables import read_table, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: ASCII characters other than letters and digits separate words; all others belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Shingles of the benchmark up to which they are sent to every executor (16 bytes each).
BROADCAST_SHINGLES = 1_000_000
#: Benchmark windows sent to every executor at once (some 300 bytes each); more take several passes over the documents.
WINDOWS_AT_ONCE = 200_000


def words(text: Column) -> Column:
    """Lower-cased (A-Z) words of a text; none for null."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(low, SEPARATORS), "")


def _run_hash(words: str, at: Column, size: int) -> Column:
    """Hash of ``size`` consecutive words from position ``at``; null where fewer are left."""
    return F.when(at <= F.size(words) - size, F.xxhash64(*(F.get(words, at + k) for k in range(size))))


def _shingles(tokens: DataFrame, sizes: list[int]) -> DataFrame:
    """The rows of ``tokens`` once for every run of words of one of the sizes, with its place ``at`` and its ``shingle``.

    Outer explodes keep the optimizer from splitting every text a second time for a filter.
    """
    runs = tokens.select("*", F.posexplode_outer("words").alias("at", "word"))
    hashes = F.array(*(_run_hash("words", F.col("at"), size) for size in sizes))
    return runs.select(*tokens.columns, "at", F.explode_outer(hashes).alias("shingle"))


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """``item, words``: every window of an item; a shorter item is one window."""
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    return (items.where(F.size("words") > 0)
            .select("item", F.explode(F.transform(F.sequence(F.lit(1), last + 1),
                                                  lambda at: F.slice("words", at, window_words))).alias("words"))
            .distinct())


def _digest(text: Column) -> Column:
    """What rows with the same text share, whatever their ids; a null text counts as empty."""
    return F.md5(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, n_words, n_hit, items`` of every document.

    ``n_hit`` counts the words inside any occurrence of a benchmark window of
    ``window_words`` words (an item with fewer is one window); ``items`` lists the items
    with occurring windows, as sorted strings.  Null and empty texts have no words, and
    items without words or with a null id match nothing.  Each row is judged by its own
    text, also where its id is null or repeated.
    """
    tokens = docs.select(F.col(id_col).alias("id"), _digest(F.col(text_col)).alias("digest"), words(F.col(text_col)).alias("words"))
    judged = _judged_texts(tokens.select("digest", "words"), benchmark, item_col, item_text_col, window_words, shingle_words)
    return (tokens.select("id", "digest", F.size("words").cast("long").alias("n_words")).join(judged, "digest", "left")
            .select("id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` holds no benchmark window."""
    tokens = docs.select(_digest(F.col("text")).alias("digest"), words(F.col("text")).alias("words"))
    judged = _judged_texts(tokens, benchmark, "item_id", "text", window_words, shingle_words)
    return docs.join(judged, _digest(docs["text"]) == judged["digest"], "left_anti")


def _judged_texts(tokens: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str,
                  window_words: int, shingle_words: int) -> DataFrame:
    """``digest, n_hit, items`` of the texts in ``tokens`` (``digest, words``) that hold a benchmark window."""
    items = benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("words"))
    owners = stored(_windows(items, window_words).groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items"))
                    .select(F.monotonically_increasing_id().alias("window"), F.col("words").alias("passage"), "items"), "windows")
    size = F.least(F.size("passage"), F.lit(shingle_words))
    sizes = sorted(row[0] for row in owners.select(size).distinct().collect()) or [shingle_words]
    parts = [_shingles(owners.where(size == length).select("window", F.col("passage").alias("words")), [length])
             for length in sizes]
    keys = stored(reduce(DataFrame.union, parts).where("shingle is not null")
                  .select("window", F.col("at").alias("offset"), "shingle"), "shingles")

    wanted = keys.select("shingle").distinct()
    found = _shingles(tokens, sizes)
    frequency = (found.select("shingle").join(F.broadcast(wanted) if keys.count() <= BROADCAST_SHINGLES else wanted, "shingle")
                 .groupBy("shingle").agg(F.count(F.lit(1)).alias("times")))
    # a window with a shingle that no document has cannot occur
    rarest = (keys.join(frequency, "shingle", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", "shingle")).alias("rarest"))
              .where("rarest.times > 0").select("window", "rarest.offset", "rarest.shingle"))
    prefixes = stored(rarest.join(owners, "window"), "prefixes")

    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    occurs = (F.col("at") >= F.col("offset")) & (F.slice("words", start + 1, F.size("passage")) == F.col("passage"))
    blocks = prefixes.count() // WINDOWS_AT_ONCE + 1
    hits = reduce(DataFrame.union, (
        found.join(F.broadcast(prefixes.where(F.pmod("shingle", F.lit(blocks)) == block)), "shingle").where(occurs)
        .select("digest", F.struct(start.alias("start"), (start + F.size("passage")).alias("end"), "items").alias("hit"))
        for block in range(blocks)))
    hits = hits.groupBy("digest").agg(F.array_sort(F.collect_list("hit")).alias("hits"))
    covered = F.aggregate("hits", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")), lambda done, c: F.struct(
        (done["hit"] + F.greatest(c["end"] - F.greatest(c["start"], done["end"]), F.lit(0))).alias("hit"),
        F.greatest(done["end"], c["end"]).alias("end")), lambda done: done["hit"])
    # read from files, the hits are a plain join side: adaptive execution can split the rows of a very common text
    return stored(hits.select("digest", covered.cast("long").alias("n_hit"),
                              F.array_sort(F.array_distinct(F.flatten(F.col("hits.items")))).alias("items")), "hits")


def contamination_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    found = find_contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
