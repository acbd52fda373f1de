"""Web archives compressed record by record with a dictionary of their own.

Each file begins with a skippable Zstandard frame that holds a dictionary trained on the
file's records.  Every record is a frame of its own behind it, so one record can be read
without the others, at nearly the size of a file compressed as a whole.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.binfiles import read_binary, write_binary
from cartwheel.llm.tables import new_folder, read_table

DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame: it ends each row that Spark writes and means nothing to a reader.
SEPARATOR = "P*M\x18\0\0\0\0"
FILE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
#: Of each record, as much of its head goes into the dictionary's training.
TRAINING_BYTES = 8 << 10
EPOCH = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str, url: str | None, payload: bytes, original: str | None, date: str = EPOCH) -> bytes:
    """One WARC record: a response, or a revisit of ``original`` without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def archive(records: list[bytes]) -> Iterator[bytes]:
    """The frames of one file: dictionary first, then one for each record.

    Too few or too small records to train on are compressed without a dictionary.
    """
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:TRAINING_BYTES] for r in records], d=8, k=256)
        raw = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw
    except zstandard.ZstdError:
        pass
    press = zstandard.ZstdCompressor(dict_data=dictionary).compress
    yield from map(press, records)


def unarchive(content: bytes) -> Iterator[bytes]:
    """The records of one file, frame by frame."""
    at, view = 0, memoryview(content)
    unpack = zstandard.ZstdDecompressor()
    while at < len(content):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic & 0xFFFFFFF0 == DICTIONARY_FRAME & 0xFFFFFFF0:
            size = int.from_bytes(view[at + 4:at + 8], "little")
            if magic == DICTIONARY_FRAME:
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8:at + 8 + size])))
            at += 8 + size
            continue
        frame = unpack.decompressobj()
        data = frame.decompress(view[at:])
        at = len(content) - len(frame.unused_data)
        yield data


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[bytes] = []
    size = 0

    def file() -> pa.RecordBatch:
        content = SEPARATOR.encode().join(archive(held))
        return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

    for batch in batches:
        for page in zip(*(column.to_pylist() for column in batch.columns)):
            page_id, url, html, original = page
            held.append(record(page_id, url, (html or "").encode(), original))
            size += len(held[-1])
            if size >= FILE_BYTES:
                yield file()
                held, size = [], 0
    if held:
        yield file()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            rows: tuple[list, ...] = ([], [], [], [], [])
            for fields, http, payload in map(parse_record, unarchive(content.as_py())):
                name = lambda key: fields[key].removeprefix("<urn:page:").removesuffix(">") if key in fields else None
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                for column, value in zip(rows, (name("WARC-Record-ID"), int(http["Content-Length"]), digest,
                                                fields["WARC-Type"], name("WARC-Refers-To"))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if k == 1 else pa.string()) for k, c in enumerate(rows)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per page; equal payloads are stored once.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest id is archived as a response and the others as revisits of it.  A null page
    is an empty payload; a null address is left out.  Pages with a null id are responses
    with an empty id; if a row is repeated, all its copies are responses.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    shared = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    named = rows.join(shared.drop("copies"), "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "html",
        F.when(F.col("id") < F.col("original"), F.col("original").cast("string")).alias("original"))
    write_binary(named.mapInArrow(_write, "content binary"), folder, SEPARATOR, one_row_a_file=True)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record."""
    return read_binary(spark, folder).mapInArrow(
        _read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archived_pages_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archives."""
    folder = new_folder(spark, "warc")
    write_archives(read_table(spark, source_dir, "pages"), folder)
    return read_archives(spark, folder).withColumns(
        {name: F.col(name).cast("long") for name in ("page_id", "refers_to")})
