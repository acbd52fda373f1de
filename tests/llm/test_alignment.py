"""Token alignment against both tokenizers run on whole texts, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from cartwheel.llm import align

PARTS = ["the", " ", " ", " ", "  ", "\n", "\t", "Unüblich", "alignment", "tokenizers", "12345", "'s", "é", "é", "日本語", "👍🏽", "\x1f",
         " ", "<|endoftext|>", "<s>", "***", ".", ",", "zzzzzzzz", "x" * 30]


def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (align.BYTE_FILE, align.PIECE_FILE))


@pytest.fixture(scope="module")
def aligner():
    return align.Aligner(*paths())


def whole_text(aligner, text: str) -> list[tuple[list[int], list[int]]]:
    """Groups of ids from encoding the whole text; none where a tokenizer changes it."""
    first = aligner.first.encode(" " + text, add_special_tokens=False).ids if text else []
    second = aligner.second.encode(text)
    spelled = [[table[k] for k in ids] for table, ids in ((aligner.first_bytes, first), (aligner.second_bytes, second))]
    if not text or any(b"".join(tokens) != f" {text}".encode() for tokens in spelled):
        return []
    ends = [list(accumulate(map(len, tokens))) for tokens in spelled]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [([k for k, e in zip(first, ends[0]) if low < e <= high], [k for k, e in zip(second, ends[1]) if low < e <= high])
            for low, high in zip([0, *cuts], cuts)]


def texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["", " ", "   ", "▁ a", *("".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(count))]


def test_groups_equal_those_of_whole_texts(aligner):
    for seed in range(4):
        some = texts(400, seed)
        tokens, bounds = aligner.align(pa.array(some))
        shown = aligner.show(tokens, bounds).to_pylist()
        for text, found in zip(some, shown):
            groups = whole_text(aligner, text)
            assert found == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), text


def test_shared_groups_on_any_ends():
    rng = random.Random(4)
    for _ in range(3000):
        size = rng.randrange(1, 40)
        first, second = (sorted({*rng.sample(range(1, size), rng.randrange(size)), size}) for _ in "ab")
        cuts = sorted(set(first) & set(second))
        assert align.shared_groups(first, second) == [(first.index(c) + 1, second.index(c) + 1) for c in cuts]
    assert align.shared_groups([], []) == []


@pytest.mark.parametrize("listed", [4096, 1])
def test_links_and_their_support(spark, aligner, monkeypatch, listed):
    """All occurrence pairs within groups; null and repeated ids and extra columns change nothing."""
    monkeypatch.setattr(align, "LISTED_LINKS", listed)
    monkeypatch.setattr(align, "BROADCAST_LINKS", 300)
    some = [*texts(60, 9), None]
    own = [Counter((a, b) for first, second in whole_text(aligner, text or "") for a in first for b in second) for text in some]
    tokens, bounds = aligner.align(pa.array([text or "" for text in some]))
    of, pairs, times = align.links(tokens, bounds)
    assert {(k, p >> 20, p & align.ID): n for k, p, n in zip(of.tolist(), pairs.tolist(), times.tolist())} == {
        (k, *pair): n for k, counts in enumerate(own) for pair, n in counts.items()}
    rows = [(k if k % 5 else None, text, k, "x") for k, text in enumerate(some)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, pairs string").repartition(3)
    aligned = align.align_texts(docs.withColumn("doc_id", docs["row"]), *paths())
    documents = Counter(pair for counts in own for pair in counts)
    most: Counter = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    expected = {k: (sum(counts.values()), sum(n for pair, n in counts.items() if documents[pair] == most[pair[0]]),
                    sum(n * documents[pair] for pair, n in counts.items())) for k, counts in enumerate(own) if counts}
    assert {row[0]: tuple(row)[1:] for row in align.link_support(aligned, "id").collect()} == expected
    assert align.align_texts(docs, *paths()).where("id is null").count() == len(rows[::5])
    assert align.align_texts(docs.limit(0), *paths()).count() == 0


def test_a_very_long_word(aligner):
    text = "".join(random.Random(1).choices("abcé日", k=200_000))
    tokens, bounds = aligner.align(pa.array([text]))
    ids = tokens & align.ID
    second = tokens & align.SECOND > 0
    ends = [set(accumulate(len(table[k]) for k in ids[own].tolist()))
            for table, own in ((aligner.first_bytes, ~second), (aligner.second_bytes, second))]
    assert aligner.show(tokens, bounds)[0].as_py().count(";") == len(ends[0] & ends[1]) - 1 > 10_000
