"""Hard negatives for contrastive training: rows of another label that score
close to an anchor, but clearly less than its best rows of the same label.

Each row keeps its angles to a few reference directions. By the triangle
inequality for angles they confine the angle between any two rows, and with both
norms the score. Rows are sorted by reference and angle and cut into blocks; an
anchor visits only blocks whose score bounds reach into what it looks for, and
there only such windows of rows are scored, in exact integers.

What it looks for is narrowed beforehand on a bounded sample of rows: if that
already holds enough results, no lower score matters. This changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from controlscope.llm.shipping import ship_package
from controlscope.session import new_output_folder

_EXACT = float(1 << 53)  # up to here, sums of integers are exact in floating point
_SLACK = 1e-6  # of an angle or a relative score; far above their rounding errors
_WINDOW = 256  # rows whose bounds are taken together within a block
_ANCHORS = 512  # anchors scored at once
_MOST = np.int64(1) << 62
_ROW = "vec_id bigint, label bigint, vector binary, norm double, angles binary, place double"


@dataclass(frozen=True)
class MiningConfig:
    """Rows whose id is divisible by ``every`` are anchors. An anchor's positives
    are its ``positives`` best rows of the same label; each gets up to
    ``negatives`` rows whose score is ``low`` to ``high`` percent of its own.
    ``sample`` rows give the ``references`` directions. There are never more
    than ``most_blocks`` blocks, whose bounds are broadcast."""

    every: int = 100
    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90
    scale: int = 256
    references: int = 16
    sample: int = 2048
    block_rows: int = 4096
    most_blocks: int = 4096


@dataclass
class Rows:
    """Rows in numpy: integer vectors, norms, and angles to the references."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @staticmethod
    def of(table: pa.Table | pa.RecordBatch) -> Rows:
        n = table.num_rows
        packed = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind).reshape(n, -1)
        return Rows(table["vec_id"].to_numpy(), table["label"].to_numpy(), packed("vector", "<i8"), table["norm"].to_numpy(), packed("angles", "<f8"))


@dataclass
class Bounds:
    """Least and largest angles to each reference, and norms, of sets of rows."""

    near: np.ndarray
    far: np.ndarray
    short: np.ndarray
    long: np.ndarray

    def scores(self, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores that no row of each set (column) can fall below or exceed for
        each anchor (row)."""
        own = angles[:, None, :]
        least = np.maximum(np.maximum(self.near - own, own - self.far), 0).max(axis=2) - _SLACK
        most = np.minimum(own + self.far, 2 * np.pi - own - self.near).min(axis=2) + _SLACK
        up, down = np.cos(np.clip(least, 0, np.pi)), np.cos(np.clip(most, 0, np.pi))
        spare = 1 + _SLACK * norms[:, None] * self.long
        return (
            norms[:, None] * down * np.where(down > 0, self.short, self.long) - spare,
            norms[:, None] * up * np.where(up > 0, self.long, self.short) + spare,
        )


def integer_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of all components, short vectors filled up with
    zeros, and which vectors are usable: not null, all components finite."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(column)), lengths)
    out = np.zeros((len(column), size))
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    usable = np.isfinite(out).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return np.floor(scale * out[usable]).astype(np.int64), usable


def directions(vectors: np.ndarray, most: int) -> np.ndarray:
    """Unit vectors as far from each other as a greedy choice gets them."""
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    units = vectors[norms > 0] / norms[norms > 0][:, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    chosen, nearest = [units[0]], units @ units[0]
    while len(chosen) < min(most, len(units)):
        chosen.append(units[int(nearest.argmin())])
        nearest = np.maximum(nearest, units @ chosen[-1])
    return np.array(chosen)


def describe(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, references: np.ndarray) -> Rows:
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    cosines = (vectors @ references.T) / np.where(norms > 0, norms, 1)[:, None]
    return Rows(ids, labels, vectors, norms, np.arccos(np.clip(cosines, -1, 1)))


def _scores(anchors: Rows, rows: Rows) -> np.ndarray:
    if anchors.norms.max(initial=0) * rows.norms.max(initial=0) * 2 < _EXACT:
        return (anchors.vectors.astype(float) @ rows.vectors.astype(float).T).astype(np.int64)
    return anchors.vectors @ rows.vectors.T


def _allowed(anchors: Rows, rows: Rows, scores: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool) -> np.ndarray:
    fits = (anchors.labels[:, None] == rows.labels) == same
    return fits & (anchors.ids[:, None] != rows.ids) & (scores >= low[:, None]) & (scores <= high[:, None])


def _narrowed(anchors: Rows, sample: Rows, low: np.ndarray, high: np.ndarray, same: bool, most: int) -> np.ndarray:
    """``low`` of every anchor and window, raised to the score of the last of
    ``most`` results if the sample holds that many."""
    scores, out = _scores(anchors, sample), low.copy()
    if len(sample.ids) >= most:
        for k in range(low.shape[1]):
            own = np.where(_allowed(anchors, sample, scores, low[:, k], high[:, k], same), scores, -_MOST)
            out[:, k] = np.maximum(low[:, k], np.partition(own, len(sample.ids) - most, axis=1)[:, len(sample.ids) - most])
    return out


def _windows(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest wanted scores of each anchor, one column for each of
    its windows; windows that are missing want nothing."""
    lows, highs = table["low"].to_pylist(), table["high"].to_pylist()
    width = max(map(len, lows), default=0)
    return (
        np.array([[*x, *[1] * (width - len(x))] for x in lows], dtype=np.int64).reshape(len(lows), width),
        np.array([[*x, *[0] * (width - len(x))] for x in highs], dtype=np.int64).reshape(len(highs), width),
    )


def _best(anchors: Rows, low: np.ndarray, high: np.ndarray, rows: Rows, same: bool, most: int) -> Iterator[pa.RecordBatch]:
    """The ``most`` best rows of a block for each anchor and window of scores."""
    cuts = np.arange(0, len(rows.ids), _WINDOW)
    reduce = lambda ufunc, values: ufunc.reduceat(values, cuts, axis=0)
    bounds = Bounds(reduce(np.minimum, rows.angles), reduce(np.maximum, rows.angles), reduce(np.minimum, rows.norms), reduce(np.maximum, rows.norms))
    least, largest = bounds.scores(anchors.norms, anchors.angles)
    overlap = np.zeros(least.shape, dtype=bool)
    for k in range(low.shape[1]):
        overlap |= (low[:, k] <= high[:, k])[:, None] & (largest >= low[:, k, None]) & (least <= high[:, k, None])
    found: list[tuple[np.ndarray, ...]] = []
    for begin, wanted in zip(cuts.tolist(), overlap.T, strict=True):
        who = np.flatnonzero(wanted)
        if len(who):
            part = Rows(*(getattr(rows, name)[begin : begin + _WINDOW] for name in ("ids", "labels", "vectors", "norms", "angles")))
            asking = Rows(*(getattr(anchors, name)[who] for name in ("ids", "labels", "vectors", "norms", "angles")))
            scores = _scores(asking, part)
            for k in range(low.shape[1]):
                a, r = np.nonzero(_allowed(asking, part, scores, low[who, k], high[who, k], same))
                found.append((anchors.ids[who[a]], np.full(len(a), k), part.ids[r], scores[a, r]))
    if found:
        anchor, window, ids, scores = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.lexsort((ids, -scores, window, anchor))
        anchor, window = anchor[order], window[order]
        fresh = np.append(True, (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1]))[: len(order)]
        place = np.arange(len(order)) - np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
        kept = place < most
        yield pa.RecordBatch.from_arrays([pa.array(column[kept]) for column in (anchor, window.astype(np.int32), ids[order], scores[order])], names=["anchor_id", "window", "found_id", "score"])


def _search(rows: DataFrame, anchors: DataFrame, shared, same: bool, most: int) -> DataFrame:
    """For each anchor and window of scores (arrays ``low`` and ``high``), its
    ``most`` best rows, numbered by ``rank``."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample, numbers, bounds = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, _ANCHORS):
                batch = whole.slice(at, _ANCHORS)
                own, (low, high) = Rows.of(batch), _windows(batch)
                if not low.shape[1]:
                    continue
                low = _narrowed(own, sample, low, high, same, most)
                least, largest = bounds.scores(own.norms, own.angles)
                visits = np.zeros(least.shape, dtype=bool)
                for k in range(low.shape[1]):
                    visits |= (low[:, k] <= high[:, k])[:, None] & (largest >= low[:, k, None]) & (least <= high[:, k, None])
                batch = batch.set_column(batch.schema.get_field_index("low"), "low", pa.array(low.tolist(), pa.list_(pa.int64())))
                batch = batch.set_column(batch.schema.get_field_index("high"), "high", pa.array(high.tolist(), pa.list_(pa.int64())))
                for block, who in zip(numbers, visits.T, strict=True):
                    asking = batch.filter(pa.array(who))
                    if asking.num_rows:
                        yield pa.RecordBatch.from_arrays([*asking.columns, pa.array(np.full(asking.num_rows, block), pa.int32())], names=[*batch.schema.names, "block"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows, current = None, None
        for whole in batches:
            blocks = whole["block"].to_numpy()
            asks = whole["low"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.append(True, (blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1]))[: len(blocks)])
            for begin, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(blocks)], strict=True):
                part = whole.slice(begin, end - begin)
                if blocks[begin] != current:
                    held, rows, current = [], None, blocks[begin]
                if not asks[begin]:
                    held.append(part)
                    continue
                rows = rows or Rows.of(pa.Table.from_batches(held))
                held = []
                for at in range(0, part.num_rows, _ANCHORS):
                    anchors = part.slice(at, _ANCHORS)
                    yield from _best(Rows.of(anchors), *_windows(anchors), rows, same, most)

    window = "low array<bigint>, high array<bigint>"
    asked = anchors.mapInArrow(ask, f"{_ROW}, {window}, block int")
    nothing = F.lit(None).cast("array<bigint>")
    both = rows.withColumn("low", nothing).withColumn("high", nothing).unionByName(asked)
    found = both.repartition("block").sortWithinPartitions("block", F.col("low").isNotNull(), "place").mapInArrow(answer, "anchor_id bigint, window int, found_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _stored(embeddings: DataFrame, config: MiningConfig, folder: str) -> tuple[DataFrame, Callable]:
    """The rows by block, as written, and what all tasks share: the sample and
    the bounds of the blocks."""
    spark = embeddings.sparkSession
    given = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "vector").where("vec_id is not null and label is not null and vector is not null")
    count, size = given.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    size = max(size, 1)
    drawn = given.orderBy(F.xxhash64("vec_id"), "vec_id").limit(config.sample).toArrow()
    vectors, usable = integer_vectors(drawn["vector"].combine_chunks(), size, config.scale) if drawn.num_rows else (np.zeros((0, size), dtype=np.int64), np.zeros(0, dtype=bool))
    references = directions(vectors, config.references)
    sample = describe(drawn["vec_id"].to_numpy()[usable], drawn["label"].to_numpy()[usable], vectors, references)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, kept = integer_vectors(batch["vector"], size, config.scale)
            rows = describe(batch["vec_id"].to_numpy()[kept], batch["label"].to_numpy()[kept], own, references)
            home = rows.angles.argmin(axis=1)
            packed = lambda values, kind: pa.array([row.tobytes() for row in values.astype(kind)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.ids), pa.array(rows.labels), packed(own, "<i8"), pa.array(rows.norms), packed(rows.angles, "<f8"), pa.array(4.0 * home + rows.angles[np.arange(len(home)), home])],
                names=["vec_id", "label", "vector", "norm", "angles", "place"],
            )

    blocks = min(max(-(-count // config.block_rows), 1), config.most_blocks)
    given.mapInArrow(place, _ROW).repartitionByRange(blocks, "place", F.xxhash64("vec_id")).withColumn("block", F.spark_partition_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block, norms = batch["block"].to_numpy(), batch["norm"].to_numpy()
                angles = np.frombuffer(b"".join(batch["angles"].to_pylist()), dtype="<f8").reshape(len(block), -1)
                for number in np.unique(block):
                    own = block == number
                    values = np.stack([[*angles[own].min(axis=0), norms[own].min()], [*angles[own].max(axis=0), norms[own].max()]])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(values.shape[1], number)), pa.array(np.arange(values.shape[1], dtype=np.int32)), pa.array(values[0]), pa.array(values[1])], names=["block", "part", "least", "most"])

    found = rows.select("block", "norm", "angles").mapInArrow(bound, "block int, part int, least double, most double").groupBy("block", "part").agg(F.min("least"), F.max("most")).orderBy("block", "part").toArrow()
    least, most = (found.column(k).to_numpy().reshape(-1, len(references) + 1) for k in (2, 3))
    bounds = Bounds(least[:, :-1], most[:, :-1], least[:, -1], most[:, -1])
    return rows, spark.sparkContext.broadcast((sample, np.unique(found.column(0).to_numpy()), bounds))


def mine(embeddings: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``embeddings`` has vec_id, label and vector (an array of numbers); other
    columns are not read. Rows with a null among these, or a component that is
    null or not finite, take no part; short vectors are filled up with zeros. A
    score is the inner product of ``floor(scale * x)`` and must fit into a long.
    Higher scores come first, then smaller ids. Ids should be unique: of anchors
    with the same id one counts, other repeated rows count each.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. An anchor without positives, or a positive without rows in
    its range of scores, has no row."""
    spark = embeddings.sparkSession
    ship_package(spark)
    folder = new_output_folder(spark, "hard-negatives")
    rows, shared = _stored(embeddings, config, folder)
    own = F.struct("label", "vector", "norm", "angles", "place")
    rows.where(F.col("vec_id") % config.every == 0).groupBy("vec_id").agg(F.min(own).alias("own")).select("vec_id", "own.*").write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    anything = anchors.withColumn("low", F.array(F.lit(-int(_MOST)))).withColumn("high", F.array(F.lit(int(_MOST))))
    _search(rows, anything, shared, True, config.positives).write.parquet(f"{folder}/positives")
    positives = spark.read.parquet(f"{folder}/positives").select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))

    ordered = F.transform(F.sort_array(F.collect_list(F.struct("window", "positive_score"))), lambda p: p["positive_score"])
    windows = positives.groupBy("anchor_id").agg(ordered.alias("scores")).select(
        F.col("anchor_id").alias("vec_id"),
        F.transform("scores", lambda s: F.ceil(s * config.low / F.lit(100).cast("decimal(3,0)")).cast("bigint")).alias("low"),
        F.transform("scores", lambda s: F.floor(s * config.high / F.lit(100).cast("decimal(3,0)")).cast("bigint")).alias("high"),
    )
    negatives = _search(rows, anchors.join(windows, "vec_id"), shared, False, config.negatives)
    return negatives.join(positives, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
