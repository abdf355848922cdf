"""Similarity join of texts on the Jaccard index of their word shingles.

A forest of MinHash prefix trees proposes candidates. Texts connected by
candidate pairs within one prefix group are then verified exactly, on the
shingles of their whole texts.

Copies with the same shingles form one class and are compared once. Links are
counted where they are found, so no table of pairs is ever built, and a group
too large for one task is cut into chunks of which every two meet in a task of
their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from controlscope.llm.components import connected_components
from controlscope.llm.forest import HASH_BYTES, JoinConfig, Prefixes, candidate_cells, kept_lengths, roots, runs
from controlscope.llm.shipping import ship_package
from controlscope.llm.textgrams import blocks, mix, per_document, shingle_hashes
from controlscope.session import new_output_folder

_COLUMNS = 4096  # shingles in one block of the incidence matrix


def _digest(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for the shingles of each text, whatever their order."""
    return per_document(np.add, mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), first, 0)


def signatures(texts: pa.Array, config: JoinConfig) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: the digest of its shingles, whether it has any, and its
    MinHash signature (one row of 16-bit hashes)."""
    hashes = config.trees * config.longest_prefix
    factors = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    digests, known, rows = [np.empty(0, np.uint64)], [np.empty(0, bool)], [np.empty((0, hashes), np.uint16)]
    for block in blocks(texts):
        shingles, first = shingle_hashes(block, config.shingle_words)
        digests.append(_digest(shingles, first))
        known.append(np.diff(first) > 0)
        own = np.empty((len(block), hashes), dtype=np.uint16)
        for k, factor in enumerate(factors):
            own[:, k] = mix(per_document(np.minimum, shingles * factor, first, 0)) >> np.uint64(48)
        rows.append(own)
    return np.concatenate(digests), np.concatenate(known), np.concatenate(rows)


def _by_task(members: DataFrame, group: str, chunks: str, run: Callable, schema: str) -> DataFrame:
    """Apply ``run`` to the members (``node`` and other columns) of each group,
    cut into as many chunks as column ``chunks`` says. Every two chunks meet in
    a task of their own; there, rows are compared whose ``side`` is 0 or
    differs."""
    chunk = F.pmod(F.xxhash64("node"), F.col(chunks))
    other = F.col("__other")
    return (
        members.withColumn("__other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(chunks) - 1)))
        .withColumn("task", F.xxhash64(group, F.least(chunk, other), F.greatest(chunk, other)))
        .withColumn("side", F.when(chunk == other, 0).when(chunk < other, 1).otherwise(2))
        .drop("__other", chunks, group)
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(run, schema)
    )


def _intersections(owner: np.ndarray, shingles: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that every two texts share, and the shingles of each; repeats
    within a text count once."""
    distinct, place = np.unique(shingles, return_inverse=True)
    owner, place = np.divmod(np.unique(owner * len(distinct) + place), max(len(distinct), 1))
    sizes = np.bincount(owner, minlength=size)
    shared = np.bincount(place, minlength=len(distinct))[place] > 1
    owner, place = owner[shared], np.unique(place[shared], return_inverse=True)[1]
    common = np.zeros((size, size))
    order = np.argsort(place, kind="stable")
    bounds = np.searchsorted(place[order], np.arange(0, (place.max(initial=-1) + 1) + _COLUMNS, _COLUMNS))
    for k, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        part = order[first:last]
        has = np.zeros((size, _COLUMNS), dtype=np.float32)
        has[owner[part], place[part] - k * _COLUMNS] = 1
        common += has @ has.T
    return common, sizes


def _exact_links(config: JoinConfig) -> Callable:
    """Every node's links within its task, and the smallest node they lead to.
    A row whose text isn't the one that its node stands for is passed over."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches):
            tasks, node, side, length = (table[c].to_numpy() for c in ("task", "node", "side", "length"))
            prefixes = Prefixes(table, config)
            bounds = np.concatenate([[0], np.flatnonzero(tasks[1:] != tasks[:-1]) + 1, [len(tasks)]])
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                owners, values, digests = [], [], []
                for block in blocks(table["text"].slice(begin, end - begin)):
                    shingles, first = shingle_hashes(block, config.shingle_words)
                    owners.append(np.repeat(np.arange(len(block)) + block.first, np.diff(first)))
                    values.append(shingles)
                    digests.append(_digest(shingles, first))
                own, sides = node[begin:end], side[begin:end]
                real = np.concatenate(digests).view(np.int64) == own
                real[np.setdiff1d(np.flatnonzero(real), np.unique(np.where(real, own, -1), return_index=True)[1])] = False
                common, sizes = _intersections(np.concatenate(owners), np.concatenate(values), len(own))
                union = sizes[:, None] + sizes[None, :] - common
                a, b = np.nonzero(np.triu(common >= config.threshold * union - 1e-9, 1))
                mine = real[a] & real[b] & ((sides[a] == 0) | (sides[a] != sides[b]))
                a, b = a[mine], b[mine]
                mine = prefixes.reported(a + begin, b + begin, length)
                a, b = a[mine], b[mine]
                links = np.bincount(np.concatenate([a, b]), minlength=len(own))
                root, linked = roots(len(own), a, b), links > 0
                yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(links[linked]), pa.array(own[root[linked]])], names=["node", "links", "root"])

    return run


def _candidates(classes: DataFrame, config: JoinConfig, folder: str) -> DataFrame:
    """Put every class (node, bytes, signature) into the trees and return the
    cells of texts to verify."""
    spark = classes.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")  # read back, a join can split the rows of a hot key
        return spark.read.parquet(f"{folder}/{name}")

    def prefix(tree: Column, length: Column | int) -> Column:
        start = tree * (config.longest_prefix * HASH_BYTES) + 1
        return F.substring("signature", start, F.lit(length) * HASH_BYTES)

    def shared(entries: DataFrame, name: str) -> DataFrame:
        """Entries whose prefix another text has, and the chunks of its group."""
        chunks = F.ceil(F.greatest(F.count("*") / config.chunk_rows, F.sum("bytes") / config.chunk_bytes, F.lit(1.0)))
        return entries.join(stored(entries.groupBy("prefix").agg(F.count("*").alias("texts"), chunks.alias("chunks")).where("texts > 1").drop("texts"), name), "prefix")

    hashed = F.transform(F.sequence(F.lit(0), F.lit(config.trees - 1)), lambda tree: F.struct(tree.alias("tree"), F.xxhash64(tree, prefix(tree, config.shortest_prefix)).alias("prefix")))
    entries = shared(classes.select("node", "bytes", F.inline(hashed)), "prefixes")
    entries = stored(entries.join(classes.select("node", "signature"), "node"), "entries")

    tree = F.col("tree")
    own_chunk = entries.withColumn("task", F.xxhash64("prefix", F.pmod(F.xxhash64("node"), "chunks"))).withColumn("place", prefix(tree, config.longest_prefix))
    neighbours = own_chunk.select("task", "place", "node", "tree", "signature").repartition("task").sortWithinPartitions("task", "place", "node")
    lengths = stored(neighbours.mapInArrow(kept_lengths(config), "node bigint, length int").groupBy("node").agg(F.max("length").alias("length")), "lengths")

    entries = entries.drop("chunks").join(lengths, "node", "left").withColumn("length", F.coalesce("length", F.lit(config.shortest_prefix)))
    least = stored(entries.groupBy("prefix").agg(F.min("length").alias("least")), "least")
    entries = entries.join(least, "prefix").withColumn("prefix", F.xxhash64(tree, prefix(tree, F.col("least")))).drop("least")
    cells = _by_task(shared(entries, "groups").drop("bytes"), "prefix", "chunks", candidate_cells(config), "task bigint, cell bigint, side int, node bigint, tree int, length int, signature binary")
    return stored(cells, "cells")


def similar_texts(documents: DataFrame, config: JoinConfig = JoinConfig()) -> DataFrame:
    """Find the near duplicates of every document.

    Returns a row per document: doc_id; class_id, the smallest doc_id among
    texts with the same shingles; class_size; group_id, the smallest doc_id
    that is reached over links; n_links, the number of other classes whose
    similarity is at least ``config.threshold``. A text of fewer than
    ``shingle_words`` words has one shingle of all its words. A text without
    words (null and empty ones too) has neither copies nor links, and its own
    id as class and group. Only doc_id and text are read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = new_output_folder(spark, "similar-texts")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, known, rows = signatures(batch["text"], config)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(digests.view(np.int64), mask=~known), pa.array([row.tobytes() for row in rows], pa.binary()), pc.binary_length(batch["text"]).cast(pa.int64())], names=["doc_id", "node", "signature", "bytes"])

    texts.mapInArrow(sketch, "doc_id bigint, node bigint, signature binary, bytes bigint").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    classes = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"), F.first("signature").alias("signature"), F.max("bytes").alias("bytes"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    cells = _candidates(classes.select("node", "bytes", "signature"), config, folder)
    chosen = cells.select("node").distinct().join(classes.select("node", "class_id"), "node")
    texts.join(chosen, F.col("doc_id") == F.col("class_id")).select("node", "text").write.parquet(f"{folder}/candidates")
    whole = cells.withColumn("task", F.xxhash64("task", "cell")).drop("cell").join(spark.read.parquet(f"{folder}/candidates"), "node")
    whole.repartition("task").sortWithinPartitions("task").mapInArrow(_exact_links(config), "node bigint, links bigint, root bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    counted = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    linked = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    groups = linked.join(classes, "node").groupBy("component").agg(F.min("class_id").alias("group_id"))
    known = classes.drop("signature", "bytes").join(counted, "node", "left").join(linked.join(groups, "component").drop("component"), "node", "left")
    known.write.parquet(f"{folder}/known")  # read back, a join can split the rows of a very large class
    known = spark.read.parquet(f"{folder}/known")
    return sketches.select("doc_id", "node").join(known, "node", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("group_id", "class_id", "doc_id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each_group(documents: DataFrame, config: JoinConfig = JoinConfig()) -> DataFrame:
    """The documents without near duplicates and, of each group of them, the
    one with the smallest doc_id. Rows that share an id stay or go together:
    they go if each of them has a near duplicate with a smaller id. Rows without
    an id stay."""
    gone = similar_texts(documents, config).groupBy("doc_id").agg(F.every(F.col("group_id") < F.col("doc_id")).alias("gone")).where("gone").select("doc_id")
    return documents.join(gone, "doc_id", "left_anti")
