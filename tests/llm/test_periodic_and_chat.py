"""Periodic runs against a brute-force search, and chats through an exact round trip."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import chat, periodic


def brute_force_runs(words: list, min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // min_periods + 1):
        same = [words[k] == words[k + period] for k in range(len(words) - period)]
        for equal, group in groupby(range(len(same)), same.__getitem__):
            group = list(group)
            start, length = group[0], len(group) + period
            shorter = (all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, period))
            if equal and length >= max(min_words, min_periods * period) and not any(shorter):
                found.append((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_texts(count: int) -> list[str | None]:
    rng = random.Random(8)
    texts: list[str | None] = [None, "", " \n", "a", "a " * 500, "a b\ta b\na  b a b a", "one two " * 9 + "two " * 9]
    for _ in range(count):
        letters = "abcde"[:rng.randrange(1, 6)]
        words = rng.choices(letters, k=rng.randrange(12)) + rng.choices(letters, k=rng.randrange(1, 9)) * rng.randrange(1, 8)
        texts.append(" ".join(words + rng.choices(letters, k=rng.randrange(8))))
    return texts


def test_runs_equal_brute_force(spark):
    texts = repetitive_texts(500)
    rows = [(k, text, "x", k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)
    found = {row["id"]: row for row in periodic.collapse_runs(docs).collect()}
    report = {row["doc_id"]: row for row in periodic.run_report(docs).collect()}
    for k, text in enumerate(texts):
        words = [word for word in re.split(r"[\x20\x09-\x0D]+", text or "") if word]
        runs = brute_force_runs(words)
        kept = [word for i, word in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        assert [tuple(run) for run in found[k]["runs"]] == runs and found[k]["n_words"] == len(words)
        assert found[k]["collapsed"] == " ".join(kept)
        most = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert tuple(report[k])[1:] == (len(runs), *most, 1000 * most[1] // most[2] if runs else None,
                                        hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    assert periodic.run_report(docs.limit(0)).count() == 0
    repeated = spark.createDataFrame([(None, "a " * 9), (None, "a " * 9), (2, "a " * 9)], "doc_id long, text string")
    assert [row["collapsed"] for row in periodic.collapse_runs(repeated).collect()] == ["a"] * 3


def test_runs_of_a_very_long_text():
    words = np.tile(np.arange(900), 400)
    assert periodic.find_runs(words, np.array([0, len(words)])).tolist() == [[0, len(words), 900]]


def test_escaping_is_reversible():
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices(["<", "|", "\\", ">", "end", "turn"], k=rng.randrange(12)))
        assert "<|" not in chat.escape(text) and chat.restore(chat.escape(text)) == text


def test_chats_come_back_as_they_were(spark):
    """Made-up turns: nulls, chat marks inside texts and roles, repeated turn numbers, and a very long conversation."""
    marked = "<|end|>\n<|turn|>assistant<|says|>ok <\\|"
    rows = [(1, 1, "assistant", "héllo"), (1, 0, "user", marked), (1, 2, "assistant", marked), (2, None, "assistant", None),
            (2, 5, None, "x"), (2, 5, "<|says|>", "y"), (2, 5, "assistant", "b"), (2, 5, "assistant", "a"), (None, 0, "user", "no id")]
    rows += [(3, k, "assistant" if k % 2 else "user", f"turn {k}") for k in range(2500)]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, block string")
    found = {row["conv_id"]: row for row in chat.chat_report(turns.repartition(4)).collect()}
    assert set(found) == {1, 2, 3, None}
    for key, row in found.items():
        own = sorted((turn for turn in rows if turn[0] == key),
                     key=lambda t: (-1 if t[1] is None else t[1], t[2] is not None, t[2] or "", t[3] or ""))
        learnt = "".join(text or "" for *_, role, text in own if role == "assistant")
        said = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in own)
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert row["formatted_chars"] > len(said)
    assert chat.format_chats(turns.where("conv_id = 3")).count() == 3
    assert chat.chat_report(turns.limit(0)).count() == 0


def test_parts_leave_placeholders(spark):
    """Attachments keep their order and place; two texts that form a mark only together are escaped."""
    part = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
    parts = [("text", "see <", None, None, None, None, None), ("text", "|image|>", None, None, None, None, None),
             ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 2.5, None), None,
             ("document", None, "c.pdf", None, None, None, 3), ("hologram", None, "d", None, None, None, None), ("text", "!", *[None] * 5)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None), (1, 2, "user", [])],
                                  f"conv_id long, turn int, role string, text array<{part}>")
    row, = chat.format_chats(turns).collect()
    begin, end = row["loss"][0]
    assert row["text"][begin:end] == "see <\\|image|><|image|><|audio|><|document|><|document|>!"
    assert [(a["kind"], a["uri"], a["tokens"]) for a in row["attachments"]] == [
        ("image", "a.png", 3), ("audio", "b.wav", 63), ("document", "c.pdf", 3072), ("document", "d", 0)]
    assert all(row["text"][a["place"]:].startswith(f"<|{a['kind']}|>") for a in row["attachments"])
    assert len(chat.read_turns(row["text"])) == 3 and turns.select(F.size("text")).count() == 3
