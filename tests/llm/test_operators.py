"""Text-corpus operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import (bpe, contamination, embeddings, lines, passages, simhash, substrings, tables, tokenshards,
                           toxicity, warc)
from cartwheel.llm.components import connected_components, local_roots

SCHEMA = "source string, doc_id long, text string, id long, lang string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "delta", "épsilon", "zeta.", "eta", "the", "of", "x"]
    passage = " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(45))
    texts: list[str | None] = [None, "", " \t\n", "a", "the " * 70, "aaaa" * 60, "Shared footer line of the site\n" * 2]
    for k in range(40):
        own = " ".join(rng.choice(words) + str(rng.randrange(90)) for _ in range(rng.randrange(1, 120)))
        if k % 4 == 0:
            own += " " + passage
        if k % 5 == 0:
            own += "\n  SHARED footer line of the Site \nend"
        texts.append(own)
    return texts + texts[10:16] + [texts[12] + " more"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([("s", k, text, -1, None) for k, text in enumerate(texts)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_force_repeats(sequences: list, length: int) -> list[np.ndarray]:
    seen, out = set(), []
    for sequence in sequences:
        gone = np.zeros(len(sequence), bool)
        for k in range(len(sequence) - length + 1):
            window = tuple(sequence[k:k + length])
            if window in seen:
                gone[k:k + length] = True
            seen.add(window)
        out.append(gone)
    return out


def test_repeated_passages(docs, empty, texts):
    words = [(text or "").encode().split() for text in texts]
    gone = brute_force_repeats(words, 20)
    found = {row["id"]: row for row in passages.drop_repeated_passages(docs).collect()}
    assert len(found) == len(texts) and sum(map(sum, gone)) > 100
    for k, own in enumerate(words):
        assert found[k]["kept"].encode() == b" ".join(w for w, out in zip(own, gone[k]) if not out)
        assert (found[k]["n_words"], found[k]["n_removed"]) == (len(own), gone[k].sum())
    assert passages.drop_repeated_passages(empty).count() == 0


def test_repeated_bytes(docs, empty, texts):
    data = [(text or "").encode() for text in texts]
    gone = brute_force_repeats(data, 100)
    found = {row["id"]: row for row in substrings.drop_repeated_bytes(docs).collect()}
    for k, own in enumerate(data):
        assert bytes(found[k]["kept"]) == bytes(b for b, out in zip(own, gone[k]) if not out)
        assert found[k]["n_spans"] == sum(out and (i == 0 or not gone[k][i - 1]) for i, out in enumerate(gone[k]))
    assert substrings.drop_repeated_bytes(empty).count() == 0


def test_hot_anchors_are_dealt_by_window(docs, texts, monkeypatch):
    monkeypatch.setattr("cartwheel.llm.repeats.HOT_ANCHOR", 1)
    gone = brute_force_repeats([(text or "").encode() for text in texts], 100)
    found = {row["id"]: row["n_removed"] for row in substrings.drop_repeated_bytes(docs).collect()}
    assert found == {k: own.sum() for k, own in enumerate(gone)}


@pytest.mark.parametrize("hot", [20_000, 1])
def test_repeats_under_repeated_ids(spark, monkeypatch, hot):
    """Copies of a row are one document; different texts under one id keep one copy of what they share."""
    monkeypatch.setattr("cartwheel.llm.repeats.HOT_ANCHOR", hot)
    a, b, c, d = (" ".join(f"{letter}{k:05}" for k in range(25)) for letter in "abcd")
    rows = [(1, a), (1, a), (2, f"{b} {c}"), (2, f"{d} {b}"), (2, f"{d} {b}"), (3, f"{a} {d}"), (None, a), (None, a)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for found in (passages.drop_repeated_passages(frame), substrings.drop_repeated_bytes(frame)):
        kept: dict[int | None, list[str]] = {}
        for row in found.collect():
            text = row["kept"] if isinstance(row["kept"], str) else bytes(row["kept"]).decode()
            kept.setdefault(row["id"], []).append(text.strip())
        assert kept[1] == [a, a] and kept[None] == [a, a] and kept[3] == [""]
        assert sorted(kept[2]) in (sorted([f"{b} {c}", d, d]), sorted([c, f"{d} {b}", f"{d} {b}"]))


def test_common_lines(docs, empty, texts):
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\r\v\f"))

    holders: dict[str, set[int]] = {}
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(k)
    found = {row["id"]: row for row in lines.drop_common_lines(docs).collect()}
    for k, text in enumerate(texts):
        kept = [line for line in (text or "").split("\n") if len(key(line)) < 20 or len(holders[key(line)]) < 3
                or max(holders[key(line)]) == k]
        assert found[k]["kept"] == "\n".join(kept)
    assert sum(row["n_dropped"] for row in found.values()) > 5
    clashing = docs.withColumns({"common": F.lit(1), "text_": F.lit("x")})
    cleaned = lines.without_common_lines(clashing)
    assert cleaned.columns == clashing.columns and cleaned.count() == len(texts)
    assert lines.drop_common_lines(empty).count() == 0


def test_common_lines_count_distinct_documents(spark):
    two, three = "a line that two documents hold", "a line that three documents hold"
    rows = [(5, f"{two}\n{three}"), (5, f"{two}\n{three}"), (6, three), (7, f"{two}\n{three}")]
    found = lines.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((row["id"], row["kept"]) for row in found.collect()) == [(5, two), (5, two), (6, ""), (7, f"{two}\n{three}")]


def test_simhash_groups(docs, empty, texts):
    prints = np.array([simhash.fingerprint(text) for text in texts], np.uint64)
    left, right = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    found = {row["id"]: row["component"] for row in simhash.simhash_groups(docs).collect()}
    assert found == dict(enumerate(local_roots(len(texts), left, right).tolist()))
    kept = simhash.keep_one_per_group(docs)
    assert kept.count() == len(set(found.values())) and kept.columns == docs.columns
    assert simhash.simhash_groups(empty).count() == 0


def test_one_row_of_near_documents_stays_whatever_the_ids(spark):
    """Also of rows with null or repeated ids; a row with an id goes before one without."""
    a, b, c = (" ".join(f"{letter}{k}" for k in range(60)) for letter in "abc")
    rows = [(None, a), (4, a), (4, a), (9, a), (None, b), (None, b), (4, c)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=lambda row: row[1]) == [(4, a), (None, b), (4, c)]


def test_bit_planes_find_all_near_fingerprints():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 300, np.uint64)
    near = values[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100, np.uint64))
    values = np.concatenate([values, near, near ^ np.uint64(0b10110)])
    for radius in (0, 3, 4):
        found = set(zip(*(x.tolist() for x in simhash.near_matrix(values, values, radius))))
        assert found == set(zip(*(x.tolist() for x in np.nonzero(np.bitwise_count(values[:, None] ^ values) <= radius))))


def test_connected_components(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (150, 139), (5, 4)]
    found = {tuple(row) for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(k, 0) for k in range(21)} | {(k, 100) for k in [*range(100, 140), 150]}


def test_contamination(spark, docs, empty):
    items = spark.createDataFrame(
        [(1, "One two three four five six seven eight nine ten eleven", 0), (2, "short ITEM", 0), (3, None, 0), (4, "!!", 0), (None, "x", 0)],
        "item_id long, text string, doc_id long")
    rows = spark.createDataFrame(
        [(0, "so: one two, three four five six seven eight nine TEN. Eleven twelve"), (1, "a short item, short item"), (2, None),
         (3, "one two three four five six seven eight nine"), (4, "Éa short-item"), (5, "")], "doc_id long, text string")
    found = {row["id"]: tuple(row)[1:] for row in contamination.find_contamination(rows, items).collect()}
    assert found == {0: (13, 11, ["1"]), 1: (5, 4, ["2"]), 2: (0, 0, []), 3: (9, 0, []), 4: (3, 2, ["2"]), 5: (0, 0, [])}
    assert contamination.find_contamination(empty, items).count() == 0
    assert contamination.find_contamination(rows, items.limit(0)).where("n_hit > 0").count() == 0
    plan = contamination.find_contamination(docs, items)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_contamination_is_judged_by_row(spark):
    """Null and repeated ids hide no benchmark text and condemn no other text."""
    items = spark.createDataFrame([(1, "short item")], "item_id long, text string")
    rows = spark.createDataFrame([(None, "a short item"), (None, "clean"), (5, "Short item!"), (5, "also clean"), (6, None)],
                                 "doc_id long, text string")
    found = contamination.find_contamination(rows, items).select("id", "n_words", "n_hit").collect()
    assert sorted(map(tuple, found), key=str) == [(5, 2, 0), (5, 2, 2), (6, 0, 0), (None, 1, 0), (None, 3, 2)]
    kept = contamination.drop_contaminated(rows, items)
    assert sorted(map(tuple, kept.collect()), key=str) == [(5, "also clean"), (6, None), (None, "clean")]


def test_embedding_groups(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 24))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 24)) * 0.1, base[:5], 3 * base[5:9]])
    rows = [(k, vector.tolist(), k % 2) for k, vector in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 24, 1), (202, [None] * 24, 1), (203, [float("nan")] * 24, 1), (204, base[0].tolist(), None), (205, [1.0], 0)]
    found = {row["id"]: (row["n_links"], row["component"]) for row in embeddings.embedding_groups(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    np.fill_diagonal(near, False)
    roots = local_roots(len(rows), *np.nonzero(near))
    assert near.sum() > 10
    assert found == {k: (near[k].sum(), roots[k]) for k in range(len(rows))} | {row[0]: (0, row[0]) for row in odd}


def test_byte_bpe_equals_the_library(spark, docs, empty, texts):
    rng = random.Random(2)
    own = bpe.ByteBpe(bpe.rank_file())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    odd = ["".join(rng.choice("abcdeé ñ\n1.'s\t\x1c　   ") for _ in range(rng.randrange(40))) for _ in range(2000)]
    odd += ["a" * 3000, "ab" * 700 + "é" * 90, "日本語のテキスト" * 30] + [text or "" for text in texts]
    odd += ["a\x1fb \x1fc", "x \ny\n", "\n\nx", " "]
    own.words.limit = 500  # so that words are forgotten in between
    for begin in range(0, len(odd), 100):
        some = odd[begin:begin + 100]
        ids, bounds = own.encode(pa.array(some))
        encoded = [ids[a:b].tolist() for a, b in pairwise(bounds.tolist())]
        assert encoded == [library.encode_ordinary(text) for text in some]
        assert [own.decode(ids).decode() for ids in encoded] == some
    for rows in (bpe.decode_ids(bpe.encode_texts(docs, bpe.rank_file()), bpe.rank_file()).collect(),
                 bpe.encode_texts(docs, bpe.rank_file(), decode=True).collect()):
        assert {row["id"]: bytes(row["decoded"]).decode() for row in rows} == {k: text or "" for k, text in enumerate(texts)}
    assert bpe.encode_texts(empty, bpe.rank_file(), decode=True).count() == 0
    repeated = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, None)], "doc_id long, text string")
    found = sorted((str(row["id"]), len(row["ids"])) for row in bpe.encode_texts(repeated, bpe.rank_file()).collect())
    assert found == [("3", 0), ("3", 2), ("None", 2), ("None", 2)]


def test_token_shards(spark, docs, empty, texts):
    folder = tables.new_folder(spark, "shards")
    tokenshards.write_token_shards(docs, folder, tokenshards.tokenizer_file(), shard_tokens=500)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokenshards.TOKENIZER_FILE))
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, tokenshards.END_ID] for text in texts]
    counts = list(map(len, ids))
    found = sorted(tokenshards.read_token_shards(spark, folder).collect())
    assert [row["n_tokens"] for row in found] == counts
    assert [row["start"] for row in found] == [sum(counts[:k]) for k in range(len(counts))]
    assert [row["crc32"] for row in found] == [zlib.crc32(np.array(own, "<u4").tobytes()) for own in ids]
    folder = tables.new_folder(spark, "shards")
    tokenshards.write_token_shards(empty, folder, tokenshards.tokenizer_file())
    assert tokenshards.read_token_shards(spark, folder).count() == 0


def test_word_encoder_equals_the_library():
    """Marks, capitals, odd white space and letters outside ASCII; few words are remembered."""
    rng = random.Random(3)
    path = tokenshards.tokenizer_file()
    tokenizer, own = Tokenizer.from_file(path), tokenshards.WordEncoder(path)
    tokenizer.encode_special_tokens, own.words.limit = True, 200
    parts = [*"abXY12.,'*_-\n\t ", "'s", "\x1f", "\u00a0", "é", "e\u0301", "ΑΣ", "İ", "ß", "日本", "<|endoftext|>", "***", " the "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    for begin in range(0, len(texts), 300):
        some = texts[begin:begin + 300]
        ids, bounds = own.encode(pa.array(some), 2)
        expected = [[*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in some]
        assert [ids[a:b].tolist() for a, b in pairwise(bounds.tolist())] == expected


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(4).integers(0, 700, 150_000).astype(np.uint32)
    shard = tokenshards.TokenShard(tokenshards.TokenShard.build(ids, pa.table({"id": [1], "tokens": [len(ids)]})))
    places = np.flatnonzero(ids == 9)
    assert (shard.tokens() == ids).all()
    assert [shard.token(k) for k in (0, 70_000, 149_999)] == ids[[0, 70_000, 149_999]].tolist()
    assert shard.count(9) == len(places) and shard.count(9, 1000) == (places < 1000).sum() and shard.count(5000) == 0
    assert [shard.find(9, k) for k in (0, 50, len(places) - 1)] == places[[0, 50, -1]].tolist()


def test_token_shard_unpacks_each_block_from_its_own_bytes(monkeypatch):
    """Reading a whole file hands the decompressor no more bytes than the file has."""
    ids = np.random.default_rng(5).integers(0, 700, 300_000)
    content = tokenshards.TokenShard.build(ids, pa.table({"id": [1], "tokens": [len(ids)]}))
    shard, handed = tokenshards.TokenShard(content + b"\n"), []

    unpacker = zstandard.ZstdDecompressor()

    class Counting:
        def decompressobj(self):
            return self

        def decompress(self, data):
            handed.append(len(data))
            return unpacker.decompressobj().decompress(data)

    monkeypatch.setattr(zstandard, "ZstdDecompressor", Counting)
    monkeypatch.setattr(zstandard, "decompress", lambda data: Counting().decompress(data))
    assert (shard.tokens() == ids).all()
    assert 0 < sum(handed) <= len(content) + 1


def test_archives(spark):
    pages = [(1, "http://a/ b", "<p>é</p>" * 9), (2, None, None), (3, "u", ""), (4, "u", "<p>é</p>" * 9), (5, "u", "x\r\n\r\ny")]
    pages += [(k, "u", f"<html>{k}" + "<div>page</div>" * 30) for k in range(10, 60)]
    folder = tables.new_folder(spark, "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    found = {int(row["page_id"]): row for row in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(pages)
    assert {k: row["refers_to"] for k, row in found.items() if row["record_type"] == "revisit"} == {1: "4", 2: "3"}
    for page, _, html in pages:
        assert found[page]["payload_digest"] == warc.payload_digest((html or "").encode())
        assert found[page]["payload_bytes"] == len((html or "").encode())


def test_toxicity_learns_pairs():
    """Only both words together are harmful here; held-out texts tell whether that was learnt."""
    rng, terms = np.random.default_rng(6), toxicity.Terms()

    def sample(count: int) -> tuple[list[np.ndarray], np.ndarray]:
        insult, group = rng.random(count) < 0.5, rng.random(count) < 0.5
        rows = [" ".join(["filler" + str(x) for x in rng.integers(0, 300, 8)] + ["dolt"] * int(a) + ["martians"] * int(b)) for a, b in zip(insult, group)]
        return [terms.of(row) for row in rows], (insult & group).astype(int)

    rows, labels = sample(4000)
    model = toxicity.learn(rows, labels)
    rows, labels = sample(800)
    assert np.mean([(model.score(row) >= 0.5) == label for row, label in zip(rows, labels)]) > 0.97
    assert 0 <= model.score(terms.of(None)) <= 1
    assert toxicity.learn([], np.empty(0, int)).score(terms.of("x")) < 0.01


def test_toxicity_learns_words_that_are_harmless_alone():
    """Made-up texts are marked if they hold both words or neither, so no single word tells anything."""
    rng, terms = np.random.default_rng(7), toxicity.Terms()

    def sample(count: int) -> tuple[list[np.ndarray], np.ndarray]:
        has = rng.random((count, 2)) < 0.5
        fillers = rng.integers(0, 300, (count, 8))
        rows = [" ".join([f"filler{x}" for x in own] + ["bridge"] * int(a) + ["tallow"] * int(b)) for own, (a, b) in zip(fillers, has)]
        return [terms.of(row) for row in rows], (has[:, 0] == has[:, 1]).astype(int)

    model = toxicity.learn(*sample(5000))
    rows, labels = sample(1000)
    assert np.mean([(model.score(row) >= 0.5) == label for row, label in zip(rows, labels)]) > 0.97


def test_toxicity_sample_is_picked_without_texts(spark):
    rows = [(k, k % 2, f"text {k // 4}") for k in range(80)] + [(80, 0, None), (81, None, "x"), (82, 2, "y")]
    frame = spark.createDataFrame(rows, "doc_id long, toxic int, text string").repartition(3)
    sample = toxicity.sample_texts(frame.drop("toxic"), frame.drop("text"), sample_rows=7)
    found = [tuple(row) for row in sample.select("toxic", "hash", "text").collect()]
    for label in (0, 1):
        texts = spark.createDataFrame(sorted({(text,) for _, own, text in rows if own == label}, key=str), "text string")
        hashes = sorted(row[0] for row in texts.selectExpr("xxhash64(text)").collect())
        assert sorted(value for own, value, _ in found if own == label) == hashes[:7]


def test_toxicity_of_odd_rows(spark, empty):
    """Null and repeated ids, null texts, columns named like those inside, and no rows at all."""
    frame = spark.createDataFrame([(k if k % 7 else None, 0.5, "you dolt" if k % 2 else "good day", k % 2) for k in range(200)]
                                  + [(1, None, None, 0)], "doc_id long, score double, text string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    assert toxicity.score_toxicity(frame, model).count() == 201
    kept = toxicity.drop_toxic(frame.withColumn("hash", F.lit(1)), model)
    assert kept.columns == [*frame.columns, "hash"]
    none = toxicity.fit_toxicity(empty, frame.select("doc_id", "toxic"))
    assert toxicity.score_toxicity(frame, none).where("score >= 0.5").count() == 0 == toxicity.score_toxicity(empty, none).count()


def test_toxicity_on_held_out_documents(spark, sf001):
    rows = toxicity.toxicity_table(spark, sf001).join(tables.read_table(spark, sf001, "labels"), "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.93
