"""WARC archives compressed with Zstandard, one frame per record.

An archive starts with a skippable frame that holds the dictionary its
records are compressed with.  Records can be decoded one at a time from
their own frame.  Payloads that occur several times are stored once: one
page keeps the content as a ``response``, the others ``revisit`` it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import stored
from lakeshore.session import work_dir
from lakeshore.shipping import ship_by_value
from lakeshore.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
#: Pages that a dictionary is trained on, at most, and its size in bytes.
DICTIONARY_PAGES = 500
DICTIONARY_BYTES = 32 << 10
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def page_uri(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def page_of(uri: str | None) -> int | None:
    return int(uri.removeprefix("<urn:page:").removesuffix(">")) if uri else None


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP head and leaves the payload out."""
    head = HTTP_HEAD % len(payload)
    block = head + payload if refers_to is None else head
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {page_uri(page_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or f'urn:page:{page_id}', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{digest_of(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {page_uri(refers_to)}", f"WARC-Profile: {PROFILE}"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_record(data: bytes) -> Record:
    """Parse a record; raises ValueError if its form or length is wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not gap or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"record lacks {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: block of {len(rest) - 4} bytes, header says {length}")
    return Record(headers, rest[:length])


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary


def read_dictionary(archive: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """The dictionary of the leading skippable frame, plain or compressed."""
    head = archive.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_MAGIC:
        archive.seek(0)
        return None
    size = struct.unpack("<I", head[4:])[0]
    content = archive.read(size)
    if len(content) != size:
        raise ValueError("archive ends within its dictionary")
    if content.startswith(FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content) if content else None


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Decode an archive record by record, holding one record at a time."""
    dictionary = read_dictionary(archive)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    data = archive.read(READ_BYTES)
    while data:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else archive.read(READ_BYTES)
        yield decode_record(b"".join(parts))
        data = data or archive.read(READ_BYTES)


def train_dictionary(payloads: list[bytes]) -> bytes:
    """A dictionary from sample pages; empty when they are too few or small."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, date: str | None = None) -> None:
    """Write ``page_id``, ``url`` and ``html`` as archives into ``folder``.

    Of pages with equal content of at least ``revisit_bytes`` bytes, the one
    with the largest id is the response and the others revisit it; null
    content is empty.  Rows of a repeated id are written as they come.  Each
    task writes one archive under a temporary name and renames it when it
    is complete, so that a repeated task replaces its own file.  Null ids
    are refused.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    sample = pages.where("html <> ''").select(F.substring("html", 1, 20_000).alias("html")).limit(DICTIONARY_PAGES).collect()
    dictionary = train_dictionary([row.html.encode() for row in sample])
    latest = stored(pages.where(F.octet_length("html") >= revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("latest"), F.min("page_id").alias("first")).where("latest <> first").drop("first"), "latest")
    linked = pages.join(latest, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("latest") != F.col("page_id"), F.col("latest")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, root = fs.FileSystem.from_uri(folder)
        name = f"part-{task.partitionId():05d}.warc.zst"
        draft = f"{root}/_{name}.{task.taskAttemptId()}"
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor()
        count, out = 0, None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if page_id.as_py() is None:
                    raise ValueError("a page without page_id can't be archived")
                if out is None:
                    out = files.open_output_stream(draft, compression=None)
                    out.write(dictionary_frame(dictionary))
                out.write(packer.compress(encode_record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)))
                count += 1
        if out is not None:
            out.close()
            files.move(draft, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"records": pa.array([count], pa.int64())})

    spark = pages.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    linked.mapInArrow(write, "records long").agg(F.sum("records")).collect()


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of archives given as Spark's ``binaryFile`` rows.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the
    full payload), ``record_type``, ``refers_to`` and ``payload`` (null for
    revisits).  A damaged archive, a wrong length or a response whose
    payload doesn't match its digest ends the job with an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        schema = pa.schema(zip(names, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())))
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for headers, block in read_records(io.BytesIO(content.as_buffer())):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    response = headers["warc-type"] == "response"
                    if response and (len(payload) != size or digest_of(payload) != digest):
                        raise ValueError(f"{headers['warc-record-id']}: payload doesn't match its length or digest")
                    rows.append((page_of(headers["warc-record-id"]), size, digest, headers["warc-type"],
                                 page_of(headers.get("warc-refers-to")), payload if response else None))
                    held += len(payload)
                    if held > 8 * READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return archives.select("content").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, read them back and list their records."""
    target = work_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), target)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(target)
    return read_archives(archives).drop("payload")


ship_by_value(__name__)
