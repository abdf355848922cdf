"""Packing of tokenized documents into training sequences of one length.

Each partition keeps a fixed number of open windows. A document's full
windows are emitted at once; what is left goes whole into the open window it
fits best. When it fits none, the fullest window is topped up with the
document's head and emitted, unless the gap is too short to be worth a cut.
Windows still open at the end of a partition are merged across partitions, so
padding does not grow with the number of partitions.

The pieces of the first pass are written once to shared storage: a lost
executor can't change sequences that were already emitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from controlscope.llm.shipping import ship_package
from controlscope.llm.wordtable import word_table
from controlscope.session import new_output_folder

_BATCH_BYTES = 4 << 20
_MERGED = 1 << 61  # set in the sequence ids of merged windows
_WIDTH = 4  # bytes of an id


@dataclass(frozen=True)
class PackingConfig:
    """``windows``: open windows in each partition; ``shortest_cut``: gaps of
    fewer tokens are padded rather than filled with a cut document;
    ``merge_group``: sequences left open that are merged in one task."""

    length: int = 4096
    windows: int = 32
    shortest_cut: int = 48
    end_id: int = 2
    merge_group: int = 4096


@dataclass
class Piece:
    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = tokens * _WIDTH
        return Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens), Piece(self.doc_id, self.start + tokens, self.ids[at:], self.doc_tokens)


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def put(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece.ids) // _WIDTH


def fill(pieces: Iterable[Piece], length: int, windows: int, shortest_cut: int) -> Iterator[tuple[Window, bool]]:
    """Windows as they are emitted, and whether each was still open at the
    end."""
    open_windows: list[Window] = []
    for piece in pieces:
        while piece.ids:
            size = len(piece.ids) // _WIDTH
            fitting = [w for w in open_windows if w.free >= size]
            if size >= length:
                head, piece = piece.cut(length)
                window = Window(length)
                window.put(head)
                yield window, False
            elif fitting:
                window = min(fitting, key=lambda w: w.free)
                window.put(piece)
                if not window.free:
                    open_windows.remove(window)
                    yield window, False
                break
            elif len(open_windows) < windows:
                open_windows.append(Window(length))
            else:
                window = min(open_windows, key=lambda w: w.free)
                open_windows.remove(window)
                if window.free >= shortest_cut:
                    head, piece = piece.cut(window.free)
                    window.put(head)
                yield window, False
    for window in open_windows:
        yield window, True


def _schema(doc_id: str) -> str:
    return f"doc_id {doc_id}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, open boolean"


def _rows(windows: Iterable[tuple[Window, bool]], first_id: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    columns: list[list] = [[] for _ in range(7)]
    held = 0

    def batch() -> pa.RecordBatch:
        kinds = (id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "open"])

    for sequence, (window, is_open) in enumerate(windows):
        offset = 0
        for piece in window.pieces:
            for column, value in zip(columns, (piece.doc_id, piece.start, piece.ids, piece.doc_tokens, first_id + sequence, offset, is_open), strict=True):
                column.append(value)
            offset += len(piece.ids) // _WIDTH
            held += len(piece.ids)
        if held >= _BATCH_BYTES:
            yield batch()
            columns, held = [[] for _ in range(7)], 0
    yield batch()


def pack(documents: DataFrame, tokenizer: str, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Pack every document into sequences of at most ``config.length`` tokens.

    ``tokenizer`` is the text of a ``tokenizers`` JSON file. A document's
    tokens are its text's ids, without special tokens, and ``end_id``; a null
    or empty text has the end token alone. Returns a row per piece: doc_id,
    start (the document's tokens before it), ids (unsigned 32-bit
    little-endian), doc_tokens, sequence_id, offset (in the sequence, without
    gaps). Pieces of repeated ids are told apart by their sequence and
    offset. Other columns of ``documents`` are not read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(tokenizer)
    rows = documents.select("doc_id", "text")
    kind, id_type = rows.schema["doc_id"].dataType.simpleString(), to_arrow_type(rows.schema["doc_id"].dataType)
    end = config.end_id.to_bytes(_WIDTH, "little")

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition.value)
        pieces = (
            Piece(doc_id, 0, ids + end, len(ids) // _WIDTH + 1)
            for batch in batches
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), table.encode(text.as_py() for text in batch["text"]), strict=True)
        )
        yield from _rows(fill(pieces, config.length, config.windows, config.shortest_cut), TaskContext.get().partitionId() << 33, id_type)

    def merge_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (Piece(row["doc_id"], row["start"], row["ids"], row["doc_tokens"]) for batch in batches for row in batch.to_pylist())
        yield from _rows(fill(pieces, config.length, 1, 1), _MERGED | TaskContext.get().partitionId() << 33, id_type)

    folder = new_output_folder(spark, "packed")
    rows.mapInArrow(first_pass, _schema(kind)).write.option("compression", "zstd").parquet(folder)
    packed = spark.read.parquet(folder)
    left = packed.where("open")
    groups = left.agg(F.count_distinct("sequence_id")).first()[0] // config.merge_group + 1
    merged = left.repartition(groups, "sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(merge_pass, _schema(kind))
    return packed.where("not open").unionByName(merged).drop("open")

