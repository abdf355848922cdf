"""Spelling variants: the words of a corpus that are one edit apart.

Words are letter runs, counted over all texts. Two words that differ by one
inserted, deleted or replaced character share their first half or their second
half, so only words with an equal half are laid side by side. There, padded
matrices of code points are compared tile by tile: every row of one tile with every
row of another. Two words are near if their common prefix and suffix together
reach the longer word's length minus one.

A rare word next to a much more frequent one is taken for a variant of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from controlscope.llm.shipping import ship_package
from controlscope.llm.textgrams import Block, blocks
from controlscope.llm.tiles import by_task, runs
from controlscope.session import new_output_folder

_BLOCK = 8 << 20  # bytes of texts whose words are counted together
_TILE = 64  # words in one tile
_TILES = 64  # pairs of tiles compared at once

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass(frozen=True)
class SpellingConfig:
    """Words count from ``least_length`` characters and ``least_count``
    occurrences. A near word is a word's form if it occurs at least ``ratio``
    times as often. Groups of more than ``chunk_rows`` words are cut."""

    least_length: int = 5
    least_count: int = 3
    ratio: int = 2
    chunk_rows: int = 8192


def letter_runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of all runs of the letters A-Z, a-z and U+00C0 to U+00FF and
    of what lies between them, with the end of the block, and whether each is
    a run of letters. No run crosses the end of a text."""
    data = block.data
    letter = _ASCII_LETTER[data]
    wide = np.flatnonzero(data == 0xC3)  # first of the two bytes of U+00C0 to U+00FF
    letter[wide] = True
    letter[np.minimum(wide + 1, max(len(data) - 1, 0))] = True
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[block.offsets] = True
    cut[1:-1] |= letter[1:] != letter[:-1]
    cuts = np.flatnonzero(cut)
    return cuts, letter[cuts[:-1]]


def count_words(documents: DataFrame, config: SpellingConfig = SpellingConfig()) -> DataFrame:
    """(word, n) for all letter runs of column ``text``, A-Z in lower case, that
    are long and frequent enough. A null text has none."""
    ship_package(documents.sparkSession)
    least = config.least_length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], _BLOCK):
                cuts, letters = letter_runs(block)
                long = letters & (np.diff(cuts) >= least)
                lower = pa.py_buffer(_LOWER[block.data])
                found = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), lower]).filter(pa.array(long))
                counted = found.cast(pa.string()).value_counts()
                counted = counted.filter(pc.greater_equal(pc.utf8_length(counted.field(0)), least))
                yield pa.RecordBatch.from_arrays([counted.field(0), counted.field(1)], names=["word", "n"])

    return documents.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= config.least_count)


def _halves() -> Column:
    """The groups that a word belongs to. ``size`` is the length of the shorter
    word of a pair: the word's own, or one less if it is the longer one."""
    own = F.char_length("word")

    def group(size: Column, first: bool) -> Column:
        head = F.floor(size / 2).cast("int")
        part = F.substring("word", F.lit(1), head) if first else F.substring("word", own - size + head + 1, size - head)
        return F.struct(F.lit(first).alias("first"), size.alias("size"), F.xxhash64(F.lit(first), size, part).alias("group"))

    return F.array(*[group(size, first) for size in (own, own - 1) for first in (True, False)])


def _matrices(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words, aligned at their first and at their last
    character, and their lengths. The paddings of two words never hide a
    difference, for lengths are compared too."""
    lengths = np.array([len(word) for word in words])
    points = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
    left, right = np.zeros((2, len(words), width), dtype=np.uint8)
    row = np.repeat(np.arange(len(words)), lengths)
    column = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left[row, column] = points
    right[row, lengths[row] - 1 - column] = points
    return left, right, lengths


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every row of ``a`` with every row of
    ``b``, in each of many tiles (tile, row, column)."""
    alike = np.ones((a.shape[0], a.shape[1], b.shape[1]), dtype=bool)
    total = np.zeros(alike.shape, dtype=np.uint8 if a.shape[2] < 255 else np.int32)
    for column in range(a.shape[2]):
        alike &= a[:, :, None, column] == b[:, None, :, column]
        if not alike.any():
            break
        total += alike
    return total


def near_pairs(words: list[str], task: np.ndarray, size: np.ndarray, first: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of near words in the same task. Rows are sorted by
    task. A pair that shares both halves counts where the first half is the
    key."""
    rows = len(words)
    left, right, lengths = _matrices([*words, *[""] * (-rows % _TILE)], int(size.max()) + 1)
    padded = [np.append(column, np.full(len(lengths) - rows, fill)) for column, fill in ((task, 0), (size, -1), (first, False), (side, 0))]
    task, size, first, side = padded
    tiles = len(lengths) // _TILE
    starts, ends = task[:rows:_TILE], task[np.minimum(np.arange(1, tiles + 1) * _TILE, rows) - 1]
    one, two, apart = [], [], 0
    while apart < tiles:
        at = np.flatnonzero(starts[apart:] <= ends[: tiles - apart])  # tiles that share a task
        if not len(at):
            break
        for part in np.array_split(at, -(-len(at) // _TILES)):
            a = part[:, None] * _TILE + np.arange(_TILE)
            b = a + apart * _TILE
            begin, longer = _shared(left[a], left[b]), np.maximum(lengths[a][:, :, None], lengths[b][:, None, :])
            # shared padding makes equal words longer than they are, which the test for different words below undoes
            near = begin.astype(np.int64) + _shared(right[a], right[b]) >= longer - 1
            t, i, j = np.nonzero(near)
            x, y = a[t, i], b[t, j]
            shorter = np.minimum(lengths[x], lengths[y])
            fits = (x < y) & (task[x] == task[y]) & (size[x] == shorter) & (size[y] == shorter) & (first[x] == first[y])
            fits &= (side[x] == 0) | (side[x] != side[y])
            fits &= first[x] == (begin[t, i, j] >= shorter // 2)
            one.append(x[fits])
            two.append(y[fits])
        apart += 1
    return np.concatenate([*one, []]).astype(np.int64), np.concatenate([*two, []]).astype(np.int64)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word with near words in its tasks: their number, and the most
    frequent one with its count (the first of equally frequent ones)."""
    for table in runs(batches):
        width = np.frexp(table["size"].to_numpy().astype(float))[1]  # words of like length share a matrix
        for like in np.unique(width):
            own = table.filter(pa.array(width == like)).combine_chunks()
            words, n = own["word"].to_pylist(), own["n"].to_numpy()
            a, b = near_pairs(words, *(own[c].to_numpy() for c in ("task", "size", "first", "side")))
            word, other = np.concatenate([a, b]), np.concatenate([b, a])
            if not len(word):
                continue
            names, place = np.unique(np.array(words, dtype=object)[other], return_inverse=True)
            order = np.lexsort((place, -n[other], word))
            found, start, count = np.unique(word[order], return_index=True, return_counts=True)
            best = other[order][start]
            yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in found], pa.string()), pa.array(count), pa.array([words[i] for i in best], pa.string()), pa.array(n[best])], names=["word", "n_near", "form", "form_n"])


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root) from (word, form): where each chain of forms ends. Every
    round doubles the steps that a word has gone; counts at least double from
    form to form, so chains are short."""
    spark, step, left = forms.sparkSession, 0, True
    links = forms.select("word", F.col("form").alias("root"))
    while left:
        links.write.parquet(f"{folder}/roots-{step}")
        links = spark.read.parquet(f"{folder}/roots-{step}")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        left = not links.join(further, "root", "left_semi").isEmpty()
        if left:
            links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
            step += 1
    return links


def variants(documents: DataFrame, config: SpellingConfig = SpellingConfig()) -> DataFrame:
    """Every counted word of column ``text`` with its near words.

    Returns word; n, its occurrences; n_near, how many words are one edit away;
    form, the most frequent of them (the first in code-point order of equals) if
    it occurs ``ratio`` times as often, else null; form_n, its occurrences; root,
    the end of the chain of forms, or the word itself. Other columns of
    ``documents`` are not read; repeated rows count again."""
    spark = documents.sparkSession
    folder = new_output_folder(spark, "spelling")
    count_words(documents, config).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    members = words.select("word", "n", F.inline(_halves())).where(F.col("size") >= config.least_length)
    large = members.groupBy("group").count().where(F.col("count") > config.chunk_rows).select("group", F.ceil(F.col("count") / config.chunk_rows).alias("chunks"))
    cut = members.join(large, "group", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1).cast("bigint")))
    near = by_task(cut, "word", "group", "chunks", _compare, "word string, n_near bigint, form string, form_n bigint")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    accepted = -F.col("best.less") >= config.ratio * F.col("n")
    words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(accepted, F.col("best.form")).alias("form"), F.when(accepted, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where("form is not null"), folder)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
