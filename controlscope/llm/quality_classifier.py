"""Text quality classifier on supervised subword embeddings.

Every word, pair of neighbouring words and run of 3 to 5 bytes is hashed to a
row of a table of learned vectors. A document is the average of its vectors,
one average for each kind of feature, and a softmax over two classes turns the
sum into a probability. Vectors and softmax weights are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled
documents; the model (a few MB, whatever the corpus size) is broadcast and
scores whole texts where they lie, without a shuffle.

A pair of words is hashed by the difference of the two word hashes, so all
immediate repetitions of a word share one vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from controlscope.llm.columns import numbered
from controlscope.llm.shipping import ship_package
from controlscope.llm.textgrams import Block, blocks, mix, per_document, word_hashes

BYTE_RUNS = (3, 4, 5)
TABLE_BITS = 16
FAMILIES = len(BYTE_RUNS) + 2


@dataclass(frozen=True)
class TrainingConfig:
    """``sample`` bounds the labelled documents that are brought to the driver
    for training, drawn by a hash of their id; scoring covers every row."""

    sample: int = 2000
    dimensions: int = 8
    epochs: int = 10
    batch: int = 32
    rate: float = 0.3
    seed: int = 7


@dataclass(frozen=True)
class QualityModel:
    """``weights`` is each table row's vector multiplied by the softmax
    weights: averaging the products equals scoring the averaged vector."""

    weights: np.ndarray
    bias: float


def features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each family of features: table rows, and each document's first."""
    data = block.data.astype(np.uint32)
    for family, width in enumerate(BYTE_RUNS):
        runs = np.zeros(max(len(data) - width + 1, 0), dtype=np.uint32)
        for k in range(width):
            runs *= np.uint32(0x01000193)
            runs += data[k : k + len(runs)] + np.uint32(1)
        runs *= np.uint32(0x9E3779B1)
        yield _within(_rows(runs >> np.uint32(32 - TABLE_BITS), family), block.offsets, width)
    words, first = word_hashes(block, fold=False)
    shift = np.uint64(64 - TABLE_BITS)
    yield _rows(words >> shift, FAMILIES - 2), first
    pairs = mix(np.diff(words)) >> shift if len(words) else words
    yield _within(_rows(pairs, FAMILIES - 1), first, 2)


def _within(runs: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``width`` items that end in the document they begin in, and each
    document's first. ``first`` numbers the items, of which each begins a run
    if enough follow."""
    crossing = np.subtract.outer(first[1:-1], np.arange(1, width)).ravel()
    keep = np.ones(len(runs), dtype=bool)
    keep[crossing[(crossing >= 0) & (crossing < len(runs))]] = False
    return runs[keep], np.concatenate([[0], np.cumsum(np.maximum(np.diff(first) - width + 1, 0))])


def _rows(rows: np.ndarray, family: int) -> np.ndarray:
    return rows.astype(np.int32) + np.int32(family << TABLE_BITS)


def _averages(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each document its distinct table rows and their share of its
    features."""
    out = []
    for block in blocks(texts):
        families = list(features(block))
        for i in range(len(block)):
            rows, shares = [], []
            for values, first in families:
                own, counts = np.unique(values[first[i] : first[i + 1]], return_counts=True)
                rows.append(own)
                shares.append(counts / max(counts.sum(), 1))
            out.append((np.concatenate(rows), np.concatenate(shares).astype(np.float32)))
    return out


def fit(texts: list[str | None], labels: list[int], config: TrainingConfig = TrainingConfig()) -> QualityModel:
    """Train on texts labelled 0 or 1. Without both labels the model is the
    smoothed share of label 1, whatever the text."""
    y = np.array(labels, dtype=np.float32)
    prior = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    size = FAMILIES << TABLE_BITS
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(size, dtype=np.float32), prior)
    random = np.random.default_rng(config.seed)
    vectors = random.normal(0, 0.1, (size, config.dimensions)).astype(np.float32)
    softmax = random.normal(0, 1, config.dimensions).astype(np.float32)  # class 1 against class 0
    vector_steps, softmax_steps = np.full(size, 1e-6, dtype=np.float32), np.float32(1e-6)
    documents = _averages(pa.array(texts, pa.string()))
    order = random.permutation(len(documents))
    batches = []
    for chosen in np.array_split(order, max(1, len(order) // config.batch)):
        rows, place = np.unique(np.concatenate([documents[i][0] for i in chosen]), return_inverse=True)
        batches.append((chosen, rows, place, np.concatenate([documents[i][1] for i in chosen]), np.repeat(np.arange(len(chosen)), [len(documents[i][0]) for i in chosen])))
    bias = prior
    for _ in range(config.epochs):
        for b in random.permutation(len(batches)):
            chosen, rows, place, share, owner = batches[b]
            own = vectors[rows]
            means = np.stack([np.bincount(owner, share * own[place, d], len(chosen)) for d in range(config.dimensions)], axis=1)
            error = (1 / (1 + np.exp(-np.clip(means @ softmax + bias, -30, 30))) - y[chosen]).astype(np.float32)
            pull = np.bincount(place, share * error[owner], len(rows)).astype(np.float32)
            softmax_pull = (error @ means / len(chosen)).astype(np.float32)
            vector_steps[rows] += pull**2
            softmax_steps += softmax_pull @ softmax_pull
            vectors[rows] -= (config.rate * pull / np.sqrt(vector_steps[rows]))[:, None] * softmax
            softmax -= 0.1 * config.rate * softmax_pull / np.sqrt(softmax_steps)
            bias -= 0.1 * config.rate * float(error.mean())
    return QualityModel(vectors @ softmax, bias)


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of label 1 for every text; a text without features (null or
    empty) has the probability of the model's bias."""
    out = [np.empty(0)]
    for block in blocks(texts):
        total = np.full(len(block), model.bias, dtype=np.float64)
        for rows, first in features(block):
            total += per_document(np.add, model.weights[rows].astype(np.float64), first, 0.0) / np.maximum(np.diff(first), 1)
        out.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
    return np.concatenate(out)


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None, config: TrainingConfig = TrainingConfig()) -> QualityModel:
    """Fit a model on labelled documents.

    ``labels`` holds ``doc_id`` and a 0/1 column; ``usable`` is a condition on
    ``doc_id`` for rows that may be learned from. Null ids and labels are
    passed over; an id with several labels counts with its lowest. The sample
    of ids is bounded by ``config.sample``, so it is safe to broadcast and to
    collect."""
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    sample = known.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label").limit(2 * config.sample).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return fit([r.text for r in rows], [r.label for r in rows], config)


def score(documents: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the probability of label 1 to every row. Nothing but ``text`` is
    read for it; all other columns pass through, and one already named
    ``column`` is replaced."""
    names = documents.drop(column).columns
    kept = numbered(documents.drop(column), "text")
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch.column(batch.schema.get_field_index("text")), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, column])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(column, DoubleType())])).toDF(*names, column)
