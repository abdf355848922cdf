"""Byte-pair encoding of whole texts by a table of distinct words, and back.

Texts are split into words and the distinct words are counted. Each word that
makes up at least one in ``table_words`` of all words is encoded once; there
can't be more than ``table_words`` of these, so their table is broadcast and
ids are joined back by position where the texts lie. The rare words that are
left are encoded where they occur. Decoding joins ids with the vocabulary's
table of byte pieces, whose size does not depend on the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from controlscope.llm.shipping import ship_package
from controlscope.llm.corpus_words import word_table
from controlscope.session import new_output_folder

_ROWS = 512  # texts in one output batch
_LONGEST = 64  # characters of a word in the table of frequent words
_COUNTED = 1 << 18  # distinct words that a task counts before it passes them on
_RARE = 1 << 22  # characters of rare words that a worker remembers
_TOKENS = 1 << 18  # ids that are joined with their pieces in one step


class PieceTable:
    """The bytes that each id of a byte-level vocabulary stands for."""

    def __init__(self, tokenizer) -> None:
        shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
        added = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        pieces = [name.encode() if name in added else bytes(byte[c] for c in name) for name in names]
        self.data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.lengths = np.array([len(piece) for piece in pieces], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray) -> bytes:
        """The pieces of all ids, one after the other."""
        parts = []
        for at in range(0, len(ids), _TOKENS):
            own = ids[at : at + _TOKENS]
            lengths = self.lengths[own]
            ends = np.cumsum(lengths)
            parts.append(self.data[np.repeat(self.starts[own] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes())
        return b"".join(parts)


@lru_cache(maxsize=2)
def piece_table(definition: str) -> PieceTable:
    """The worker's table for a tokenizer, given the text of its JSON file."""
    return PieceTable(word_table(definition).tokenizer)


def frequent_words(documents: DataFrame, definition: Broadcast, table_words: int) -> dict[str, bytes]:
    """Packed ids of the words of at most 64 characters that each make up one
    in ``table_words`` or more of all such words in ``text``. Words that a task
    meets only once are left out before the shuffle."""
    spark = documents.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = word_table(definition.value), Counter()

        def counted() -> pa.RecordBatch:
            own = {word: n for word, n in counts.items() if n > 1 and len(word) <= _LONGEST}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(own.keys(), pa.string()), pa.array(own.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(table.split(text.as_py() or ""))
                if len(counts) > _COUNTED:
                    yield counted()
        yield counted()

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition.value)
        for batch in batches:
            ids = pa.array(table.encode(batch["word"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["word"], ids], names=["word", "ids"])

    folder = new_output_folder(spark, "word-counts")
    documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    least = (counts.agg(F.sum("n")).first()[0] or 0) / table_words
    found = counts.where(F.col("n") >= least).select("word").mapInArrow(encode_words, "word string, ids binary").toArrow()
    return dict(zip(found["word"].to_pylist(), found["ids"].to_pylist(), strict=True))


def encode(documents: DataFrame, tokenizer: str, table_words: int = 1 << 20) -> DataFrame:
    """Add ``ids`` (array of int), the ids of the whole ``text`` without
    special tokens; an empty array for a null or empty text. ``tokenizer`` is
    the text of a ``tokenizers`` JSON file. Other columns pass through; one
    already named ``ids`` is replaced. ``documents`` is read twice: to count
    words at once, and to encode when the result is used."""
    kept = documents.drop("ids")
    spark = documents.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(tokenizer)
    frequent = spark.sparkContext.broadcast(frequent_words(documents, definition, table_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition.value)
        table.begin_with(frequent.value, _RARE)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                packed = list(table.encode(text.as_py() for text in batch["text"]))
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]), pa.int32()),
                    pa.array(np.frombuffer(b"".join(packed), dtype="<i4")),
                )
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for under a byte-level
    vocabulary, special tokens included; bytes that are no UTF-8 become
    replacement characters. A null array gives an empty text."""
    kept = encoded.drop("decoded")
    ship_package(encoded.sparkSession)
    definition = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_table(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                ids = batch["ids"].flatten().to_numpy()
                tokens = np.cumsum(pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy())
                ends = np.concatenate([[0], np.cumsum(pieces.lengths[ids])])[tokens].tolist()
                data = pieces.join(ids)
                texts = [data[start:end].decode(errors="replace") for start, end in zip([0, *ends[:-1]], ends, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("decoded", StringType())]))
