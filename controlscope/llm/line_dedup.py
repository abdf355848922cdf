"""Removal of lines that several documents share.

A line's key is the line without white space at its ends and with A-Z in lower
case. Of a key that occurs in two or more documents, only the lines of the
document with the smallest id stay.

Two Bloom filters keep most lines out of the shuffle. One pass sends 64-bit
hashes of keys, distinct within a task, to tasks that each own a range of
hashes; there a filter of hashes seen once decides what enters the filter of
hashes seen twice. The second pass looks every line up in the latter. Only
suspected repeats are shuffled, by a digest of the whole key, to confirm them
exactly and to choose the document that keeps them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from controlscope.llm.columns import numbered
from controlscope.llm.shipping import ship_package
from controlscope.session import new_output_folder

SPACE = b" \t\n\x0b\x0c\r"
_DIGEST_BYTES = 16
_PROBES = 6


@dataclass(frozen=True)
class LineConfig:
    """``least_length``: code points of the shortest key that counts.
    ``seen_twice_bytes``: size of the whole filter of repeated keys, which is
    broadcast. ``seen_once_bytes``: size of the filter of all keys in each
    segment of the hashes; there are as many segments as shuffle partitions,
    64 at least. Ten bits a key keep false suspects near one in a hundred; a
    fuller filter lets more lines through to the exact step and changes no
    result. All sizes are powers of two."""

    least_length: int = 10
    seen_twice_bytes: int = 1 << 23
    seen_once_bytes: int = 1 << 20


def line_keys(text: bytes, least_length: int) -> list[bytes | None]:
    """The key of every line of a text, or None where it is too short."""
    keys = []
    for line in text.split(b"\n"):
        key = line.strip(SPACE).lower()  # on bytes, lower() changes A-Z only
        short = len(key) < least_length or len(key) < 4 * least_length and len(key.decode(errors="replace")) < least_length
        keys.append(None if short else key)
    return keys


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=_DIGEST_BYTES).digest()


class BloomFilter:
    """A set of 64-bit hashes that may hold a few it was never given. The
    length of ``bits`` is a power of two."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def _places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        for i in range(_PROBES):
            yield (hashes + np.uint64(i) * step * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - int(len(self.bits) * 8 - 1).bit_length())

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for place in self._places(hashes):
            found &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    def add(self, hashes: np.ndarray) -> None:
        for place in self._places(hashes):
            np.bitwise_or.at(self.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))


def _hashes(text: bytes, config: LineConfig) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(key) for key in line_keys(text, config.least_length) if key is not None], dtype=np.uint64)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]


def repeated_filter(documents: DataFrame, config: LineConfig) -> np.ndarray:
    """Filters of the keys that two or more documents may share, one row of
    bits for each segment of the hashes."""
    spark = documents.sparkSession
    segments = 1 << (max(64, int(spark.conf.get("spark.sql.shuffle.partitions"))) - 1).bit_length()
    twice_bytes = max(config.seen_twice_bytes // segments, 64)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_hashes(text, config)) for text in _texts(batch)]
            own, documents_with = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((own % np.uint64(segments)).astype(np.int32)), pa.array(own.view(np.int64)), pa.array(documents_with > 1)], names=["segment", "hash", "repeated"])

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, BloomFilter] = {}
        twice: dict[int, BloomFilter] = {}
        for batch in batches:
            segment, hashed, repeated = (batch[c].to_numpy(zero_copy_only=False) for c in ("segment", "hash", "repeated"))
            for s in np.unique(segment).tolist():
                if s not in once:
                    once[s], twice[s] = (BloomFilter(np.zeros(n, dtype=np.uint8)) for n in (config.seen_once_bytes, twice_bytes))
                here = segment == s
                own, place, times = np.unique(hashed[here].view(np.uint64), return_inverse=True, return_counts=True)
                again = (times > 1) | (np.bincount(place, repeated[here], len(own)) > 0) | once[s].has(own)
                twice[s].add(own[again])
                once[s].add(own)
        yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int32()), pa.array([f.bits.tobytes() for f in twice.values()], pa.binary())], names=["segment", "bits"])

    rows = documents.select("text").mapInArrow(hashes, "segment int, hash bigint, repeated boolean").repartition("segment").mapInArrow(filters, "segment int, bits binary").collect()
    bits = np.zeros((segments, twice_bytes), dtype=np.uint8)
    for row in rows:
        bits[row.segment] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits


def drop_repeated_lines(documents: DataFrame, config: LineConfig = LineConfig()) -> DataFrame:
    """Remove shared lines from every text.

    Returns the columns of ``documents`` with the remaining lines, joined by a
    line feed, as ``text``, and adds n_lines (before) and n_dropped; columns
    that had these names are replaced. A null or empty text has one empty
    line. Rows with one id are one document. A document without an id keeps a
    line only if no document with an id has it."""
    spark = documents.sparkSession
    ship_package(spark)
    bits = spark.sparkContext.broadcast(repeated_filter(documents, config))
    kind = documents.schema["doc_id"].dataType

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = [BloomFilter(row) for row in bits.value]
        for batch in batches:
            keys = [(i, key) for i, text in enumerate(_texts(batch)) for key in dict.fromkeys(line_keys(text, config.least_length)) if key is not None]
            hashed = np.array([xxhash.xxh3_64_intdigest(key) for _, key in keys], dtype=np.uint64)
            segment = (hashed % np.uint64(len(segments))).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            bounds = np.searchsorted(segment[order], np.arange(len(segments) + 1))
            found = np.zeros(len(keys), dtype=bool)
            for s in np.flatnonzero(np.diff(bounds)):
                here = order[bounds[s] : bounds[s + 1]]
                found[here] = segments[s].has(hashed[here])
            chosen = [keys[i] for i in np.flatnonzero(found)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array([i for i, _ in chosen], pa.int64())), pa.array([digest(key) for _, key in chosen], pa.binary())], names=["doc_id", "line"])

    folder = new_output_folder(spark, "repeated-lines")
    found = StructType().add("doc_id", kind).add("line", "binary")
    documents.select("doc_id", "text").mapInArrow(suspects, found).write.parquet(folder)
    lines = spark.read.schema(found).parquet(folder)
    shared = (
        lines.groupBy("line")
        .agg(F.min("doc_id").alias("__keeper"), F.max("doc_id").alias("__last"), F.count("doc_id").alias("__with_id"), F.count("*").alias("__all"))
        .where("__keeper < __last or (__with_id > 0 and __with_id < __all)")
        .select("line", "__keeper")
    )
    shared.write.parquet(f"{folder}-shared")  # read back, a join can split the rows of a very common line
    shared = spark.read.parquet(f"{folder}-shared")
    lost = lines.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("__keeper"))).groupBy(F.col("doc_id").alias("__doc_id")).agg(F.collect_set("line").alias("__lost"))
    kept = numbered(documents.drop("n_lines", "n_dropped"), "doc_id", "text")
    marked = kept.join(lost, F.col("doc_id").eqNullSafe(F.col("__doc_id")), "left").select(*kept.columns, "__lost")
    names = [*kept.columns, "n_lines", "n_dropped"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, lost in zip(_texts(batch), batch["__lost"], strict=True):
                lines = text.split(b"\n")
                before.append(len(lines))
                if lost.is_valid:
                    gone = set(lost.as_py())
                    lines = [line for line, key in zip(lines, line_keys(text, config.least_length), strict=True) if key is None or digest(key) not in gone]
                    text = b"\n".join(lines)
                texts.append(text)
                dropped.append(before[-1] - len(lines))
            columns = {name: batch[name] for name in names[:-2]} | {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names=names)

    return marked.mapInArrow(remove, StructType([*kept.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])).toDF(*documents.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped")
