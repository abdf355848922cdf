"""Web archives (WARC 1.1) compressed with a shared Zstandard dictionary.

A dictionary is trained on a bounded sample of payloads. Every archive file
starts with a skippable frame that holds it, and each record is a Zstandard
frame of its own, so one record can be read with a single seek. Of equal
payloads one is stored as a response; the others are revisit records that
refer to it.

Files are written by the tasks to a folder that all executors share. A task
that runs again writes a new file, and only files named in the returned
manifest count, so a lost executor leaves no half archive behind.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.llm.shipping import ship_package
from controlscope.session import new_output_folder

_SKIPPABLE = 0x184D2A5D  # frame type that carries a dictionary in .warc.zst files
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace for URLs

_BATCH_BYTES = 4 << 20

MANIFEST = "page_id bigint, file string, offset bigint, length bigint"
RECORDS = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"


@dataclass(frozen=True)
class ArchiveConfig:
    """``sample`` payloads of at most ``sample_bytes`` each train the
    dictionary. Payloads shorter than ``least_revisit`` bytes are always stored
    as responses. ``archived_at`` is the date of every record."""

    sample: int = 400
    sample_bytes: int = 16_384
    dictionary_bytes: int = 32_768
    level: int = 3
    least_revisit: int = 0
    archived_at: datetime = datetime(2024, 1, 1, tzinfo=UTC)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary; too few or too small samples serve as one
    themselves, and without any the dictionary is empty."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        joined = b"".join(samples)[-size:]
        return joined if len(joined) >= 8 else b""


def _record_id(page_id: int | None, url: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{page_id} {url}')}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, archived_at: datetime) -> bytes:
    """One WARC record. ``Archive-*`` are extension fields: the ids of pages
    in the table, and the payload's length, which a revisit doesn't hold."""
    block = _HTTP_HEAD if revisit else _HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url),
        "WARC-Date": archived_at.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "Archive-Page-ID": page_id,
        "Archive-Refers-To-Page-ID": refers_to,
        "Archive-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The columns of ``RECORDS`` from one uncompressed record. Digest and
    length of a response come from its payload, not from its fields."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    number = lambda name: int(fields[name]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else block.partition(b"\r\n\r\n")[2]
    return {
        "page_id": number("Archive-Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": number("Archive-Payload-Length") if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "refers_to": number("Archive-Refers-To-Page-ID"),
        "payload": payload,
    }


def with_roles(pages: DataFrame, least_revisit: int = 0) -> DataFrame:
    """page_id, url, html and ``refers_to``: null for pages to store as
    responses, else the page_id of the response with the same payload, which is
    the largest. A null html is an empty payload. Rows that repeat the
    response's page_id are responses too; a page without an id is stored as a
    response when no page with its payload has one."""
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url"), F.coalesce("html", F.lit("")).alias("html")).withColumn("_digest", F.unhex(F.sha1("html")))
    repeated = (
        rows.where(F.octet_length("html") >= least_revisit)
        .groupBy("_digest")
        .agg(F.max("page_id").alias("_kept"), F.count("*").alias("_rows"))
        .where("_rows > 1")
    )
    return rows.join(repeated, "_digest", "left").select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("_kept")), F.col("_kept")).alias("refers_to"))


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder named as Hadoop names it (file:/a is a
    local path there)."""
    return pafs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def sample_texts(pages: DataFrame, config: ArchiveConfig) -> list[bytes]:
    """The beginnings of the ``sample`` pages with the least hashes. Hashes are
    chosen first, so that no other texts leave their tasks."""
    hashed = pages.select(F.xxhash64("page_id", "html").alias("draw"), F.substring("html", 1, config.sample_bytes).alias("html")).where("length(html) > 0")
    last = hashed.select("draw").orderBy("draw").limit(config.sample).agg(F.max("draw")).first()[0]
    return [row.html.encode() for row in hashed.where(F.col("draw") <= last).orderBy("draw", "html").limit(config.sample).collect()]


def write_archives(pages: DataFrame, folder: str, config: ArchiveConfig = ArchiveConfig()) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) to
    archive files in ``folder`` and return their manifest (``MANIFEST``), which
    is kept in the same folder. Other columns aren't read. An empty table has
    an empty manifest."""
    spark = pages.sparkSession
    ship_package(spark)
    dictionary = train_dictionary(sample_texts(pages, config), config.dictionary_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        path = f"{path}/{uuid.uuid4().hex}.warc.zst"
        compressor = zstandard.ZstdCompressor(level=config.level, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, offset = None, 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist() if batch.num_rows else []:
                if out is None:
                    files.create_dir(path.rpartition("/")[0])
                    out = files.open_output_stream(path, compression=None)
                    out.write(struct.pack("<II", _SKIPPABLE, len(dictionary)) + dictionary)
                    offset = 8 + len(dictionary)
                record = compressor.compress(record_bytes(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], row["refers_to"] is not None, config.archived_at))
                out.write(record)
                rows.append({"page_id": row["page_id"], "file": path.rpartition("/")[2], "offset": offset, "length": len(record)})
                offset += len(record)
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))
        if out is not None:
            out.close()

    with_roles(pages, config.least_revisit).mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read every record of a manifest back from its archive file.

    Returns ``RECORDS``; ``payload`` is null for revisits, and for all rows
    when ``payloads`` is false. Lengths and digests of responses are taken from
    the payload that was read."""
    names = [column.split()[0] for column in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        name, source, decompressor = None, None, None
        for batch in batches:
            rows, held = [], 0
            for file, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length")), strict=True):
                if file != name:
                    name, source = file, files.open_input_file(f"{path}/{file}")
                    dictionary = source.read(struct.unpack("<II", source.read(8))[1])
                    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
                source.seek(offset)
                record = parse_record(decompressor.decompress(source.read(length)))
                held += record["payload_bytes"]
                rows.append(record if payloads else record | {"payload": None})
                if held > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(run, RECORDS)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives that all executors share."""
    return new_output_folder(spark, "archives")
