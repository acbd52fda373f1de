"""Conversations as training text: marked turns, placeholders for attachments, and a loss mask.

A turn's content is a text or a list of typed parts.  A visitor flattens the parts in their
order: texts are kept, images, audio and documents leave a placeholder, and a reference to
each with the tokens that it stands for is recorded beside the text.  Control strings within
texts and roles are escaped, so that only the template's own marks are marks, and can be
restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartwheel.llm.tables import new_folder

START, BODY, END = "<|turn|>", "<|says|>", "<|end|>"
TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.DOTALL)
TURNS_A_ROW = 1000

SPAN = pa.struct({"begin": pa.int32(), "end": pa.int32()})
ATTACHMENT = pa.struct({"kind": pa.string(), "uri": pa.string(), "place": pa.int32(), "tokens": pa.int64()})
FORMATTED = ("block long, text string, loss array<struct<begin: int, end: int>>, "
             "attachments array<struct<kind: string, uri: string, place: int, tokens: long>>")


def escape(text: str) -> str:
    """The text without ``<|``: a backslash goes before the bar, after any that are there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "|" in text else text


def restore(text: str) -> str:
    """The text as it was before ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "|" in text else text


@dataclass(frozen=True)
class TokenSizes:
    """How many tokens a model spends on an attachment."""

    patch_pixels: int = 28
    tokens_a_second: int = 25
    tokens_a_page: int = 1024


@dataclass
class PartVisitor:
    """Flattens the typed parts of one turn.

    A part has a ``kind``, and as that needs ``text``, ``uri``, ``width``, ``height``,
    ``seconds`` or ``pages``; what it lacks counts as empty or 0.  A part of an unknown kind
    leaves the placeholder of a document.
    """

    sizes: TokenSizes = TokenSizes()
    pieces: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)  # adjacent texts are escaped as one: together they can form a mark
    length: int = 0
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        if part.get("kind") in ("text", None) and part.get("uri") is None:
            self.texts.append(part.get("text") or "")
        else:
            {"image": self.image, "audio": self.audio}.get(part.get("kind"), self.document)(part)

    def image(self, part: dict) -> None:
        sides = [ceil((part.get(side) or 0) / self.sizes.patch_pixels) for side in ("width", "height")]
        self._attach("image", part, sides[0] * sides[1])

    def audio(self, part: dict) -> None:
        self._attach("audio", part, ceil((part.get("seconds") or 0) * self.sizes.tokens_a_second))

    def document(self, part: dict) -> None:
        self._attach("document", part, (part.get("pages") or 0) * self.sizes.tokens_a_page)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self._close_text()
        self.attachments.append({"kind": kind, "uri": part.get("uri"), "place": self.length, "tokens": tokens})
        self._add(f"<|{kind}|>")

    def _close_text(self) -> None:
        self._add(escape("".join(self.texts)))
        self.texts = []

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def flatten(self, content: str | list[dict | None] | None) -> str:
        """The content as one text; ``attachments`` then lists what its placeholders stand for."""
        for part in [{"text": content}] if isinstance(content, str) or content is None else content:
            self.visit(part or {})
        self._close_text()
        return "".join(self.pieces)


class ChatText:
    """One formatted stretch of a conversation, turn by turn."""

    def __init__(self, sizes: TokenSizes):
        self.sizes, self.pieces, self.length = sizes, [], 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def add(self, role: str | None, content: str | list[dict | None] | None, learnt: bool) -> None:
        visitor = PartVisitor(self.sizes)
        head, body = f"{START}{escape(role or '')}{BODY}", visitor.flatten(content)
        begin = self.length + len(head)
        if learnt:
            self.loss.append({"begin": begin, "end": begin + len(body)})
        self.attachments += [one | {"place": one["place"] + begin} for one in visitor.attachments]
        self.pieces += [head, body, END, "\n"]
        self.length = begin + len(body) + len(END) + 1


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and content of each turn of a formatted text, restored."""
    return [(restore(role), restore(body)) for role, body in TURN.findall(text)]


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 content_col: str = "text", learnt_role: str = "assistant", sizes: TokenSizes = TokenSizes()) -> DataFrame:
    """``id, block, text, loss, attachments``: conversations as training text, one a row.

    ``content_col`` holds texts or arrays of parts (see :class:`PartVisitor`).  ``loss``
    marks the stretches of ``text`` to learn from, in characters: what ``learnt_role``
    says, without the marks around it.  Null contents and roles are empty.  Turns without a
    number come first; those with the same number follow by role, then content.  Rows
    without an id are one conversation.  Conversations of thousands of turns take several
    rows, a block of turn numbers each, so that no task gets all of a very long one.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).cast("string").alias("role"),
                        F.col(content_col).alias("content"),
                        F.coalesce(F.floor(F.col(turn_col) / TURNS_A_ROW), F.lit(0)).cast("long").alias("block"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, chat = None, ChatText(sizes)

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([open_key[0]], id_type), pa.array([open_key[1]], pa.int64()), pa.array(["".join(chat.pieces)]),
                 pa.array([chat.loss], pa.list_(SPAN)), pa.array([chat.attachments], pa.list_(ATTACHMENT))],
                ["id", "block", "text", "loss", "attachments"])

        for batch in batches:
            id_type = batch["id"].type
            for key in zip(*(batch[name].to_pylist() for name in ("id", "block", "role", "content"))):
                if key[:2] != open_key:
                    if open_key:
                        yield row()
                    open_key, chat = key[:2], ChatText(sizes)
                chat.add(key[2], key[3], key[2] == learnt_role)
        if open_key:
            yield row()

    return (rows.repartition("id", "block").sortWithinPartitions("id", "block", "turn", "role", "content")
            .mapInArrow(run, f"id {kind}, {FORMATTED}"))


def digest_chats(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read from their texts and loss masks alone.

    ``id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: the digests are
    those of role and content of all turns, a line end after each, and of the restored text
    under the mask.  A conversation's rows are read one after the other, never together.
    """
    kind = formatted.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, open_id, counts, digests = [], None, None, None
        names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def close() -> None:
            if counts:
                out.append((open_id, counts[0], digests[0].hexdigest(), counts[1], digests[1].hexdigest(), counts[2]))

        def rows() -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*out), types)], names)

        for batch in batches:
            id_type = batch["id"].type
            for own, text, loss in zip(*(batch[name].to_pylist() for name in ("id", "text", "loss"))):
                if counts is None or own != open_id:
                    close()
                    open_id, counts, digests = own, [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
                for role, body in read_turns(text):
                    counts[0] += 1
                    digests[0].update(f"{role}\n{body}\n".encode())
                for span in loss:
                    learnt = restore(text[span["begin"]:span["end"]])
                    counts[1] += len(learnt)
                    digests[1].update(learnt.encode())
                counts[2] += len(text)
            if out:
                yield rows()
                out.clear()
        close()
        if out:
            yield rows()

    return (formatted.select("id", "block", "text", "loss").repartition("id").sortWithinPartitions("id", "block").mapInArrow(
        run, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def chat_report(turns: DataFrame) -> DataFrame:
    """Write all conversations as training text, read them back, and say what they hold."""
    spark = turns.sparkSession
    folder, formatted = new_folder(spark, "chats"), format_chats(turns)
    formatted.write.parquet(folder)
    return digest_chats(spark.read.schema(formatted.schema).parquet(folder)).withColumnRenamed("id", "conv_id")
