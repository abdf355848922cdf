"""Exact deduplication against an index of texts seen before.

Texts are equal when they are the same without white space. The history's
distinct digests are indexed by minimal perfect hash functions, one for each
shard of digests: a shard of n digests has n slots, each with the full digest
and a locator of its best row, and needs one small integer for every few
digests to find them. Newer rows, reduced to one record a digest, look their
digest up and compare all its bytes. Members compete with the located row;
the others are grouped among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from controlscope.llm.shipping import ship_package
from controlscope.session import new_output_folder

SPACE = "[\\x20\\x09-\\x0D]+"
_BUCKET = 4  # digests that share one displacement, on average


@dataclass(frozen=True)
class PerfectHash:
    """Places n distinct 32-byte digests in n slots without a clash."""

    displacements: np.ndarray
    size: int

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest; any slot for one that isn't a member."""
        parts = digests.view("<u8").reshape(-1, 4)
        moved = self.displacements[parts[:, 0] % np.uint64(len(self.displacements))].astype(np.uint64)
        return _slot(parts, moved, self.size)


def _slot(parts: np.ndarray, moved: np.ndarray | np.uint64, size: int) -> np.ndarray:
    x = parts[:, 1] ^ (moved + np.uint64(1)) * (parts[:, 2] | np.uint64(1))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build(digests: np.ndarray) -> PerfectHash:
    """Hash and displace: buckets are placed largest first, each by the first
    displacement that sends all its digests to free slots."""
    parts = digests.view("<u8").reshape(-1, 4)
    size = len(parts)
    buckets = size // _BUCKET + 1
    bucket = (parts[:, 0] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    displacements, taken = np.zeros(buckets, dtype=np.uint32), np.zeros(size, dtype=bool)
    for b in np.argsort(-np.diff(bounds), kind="stable"):
        own = parts[order[bounds[b] : bounds[b + 1]]]
        first, tries = 0, 64
        while len(own):
            moves = np.arange(first, first + tries, dtype=np.uint64)
            slots = np.stack([_slot(own[i : i + 1], moves, size) for i in range(len(own))], axis=1)
            free = ~taken[slots].any(axis=1)
            if len(own) > 1:
                free &= (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
            if free.any():
                at = int(free.argmax())
                displacements[b] = first + at
                taken[slots[at]] = True
                break
            first, tries = first + tries, min(2 * tries, 1 << 16)
    return PerfectHash(displacements, size)


_INDEX = "shard int, displacements binary, digests binary, doc_ids array<bigint>, rows array<bigint>, lengths array<bigint>, counts array<bigint>"
_BEST = "digest binary, keep_id bigint, keep_row bigint, group_size bigint"


def _records(rows: DataFrame) -> DataFrame:
    """One record a digest: its best row (most code points, then the smallest
    id, then the first row; a null id comes last) and how many rows it has."""
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("without_id"), "doc_id", "row")).alias("best")
    return rows.groupBy("shard", "digest").agg(best, F.count("*").alias("rows")).select("shard", "digest", "best.doc_id", "best.row", (-F.col("best.shorter")).alias("length"), "rows")


def _digests(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["digest"].to_pylist()), dtype=np.uint8).reshape(-1, 32)


def build_index(records: DataFrame) -> DataFrame:
    """Index the history's records: a row for each shard with the perfect
    hash's displacements and, in the order of the slots, the full digests, the
    located rows and the sizes of their groups."""

    def run(table: pa.Table) -> pa.Table:
        digests = _digests(table)
        found = build(digests)
        order = np.argsort(found.slots(digests))
        columns = [table[c].to_numpy(zero_copy_only=False)[order] if table[c].null_count == 0 else table[c].take(pa.array(order)).to_pylist() for c in ("doc_id", "row", "length", "rows")]
        return pa.Table.from_pydict(
            {"shard": table["shard"][:1], "displacements": [found.displacements.tobytes()], "digests": [digests[order].tobytes()]}
            | {name: pa.array([list(c)], pa.list_(pa.int64())) for name, c in zip(("doc_ids", "rows", "lengths", "counts"), columns, strict=True)}
        )

    return records.groupBy("shard").applyInArrow(run, _INDEX)


def look_up(index: DataFrame, records: DataFrame) -> DataFrame:
    """Merge newer records with the index: a row for every digest of either,
    with the best row of both and the size of the whole group."""

    def run(slots: pa.Table, new: pa.Table) -> pa.Table:
        best = []
        if slots.num_rows:
            held = np.frombuffer(slots["digests"][0].as_py(), dtype=np.uint8).reshape(-1, 32)
            best = [list(x) for x in zip(*(slots[c][0].as_py() for c in ("doc_ids", "rows", "lengths", "counts")), strict=True)]
        keys = [row.tobytes() for row in held] if best else []
        if new.num_rows:
            digests = _digests(new)
            places = np.full(len(digests), -1)
            if best:
                found = PerfectHash(np.frombuffer(slots["displacements"][0].as_py(), dtype=np.uint32), len(held)).slots(digests)
                places = np.where((held[found] == digests).all(axis=1), found, -1)
            for place, digest, row in zip(places.tolist(), digests, new.select(["doc_id", "row", "length", "rows"]).to_pylist(), strict=True):
                mine = [row["doc_id"], row["row"], row["length"], row["rows"]]
                if place < 0:
                    keys.append(digest.tobytes())
                    best.append(mine)
                else:
                    theirs = best[place]
                    order = lambda r: (-r[2], r[0] is None, r[0] or 0, r[1])
                    best[place] = [*min(mine, theirs, key=order)[:3], mine[3] + theirs[3]]
        return pa.table({"digest": pa.array(keys, pa.binary()), "keep_id": pa.array([b[0] for b in best], pa.int64()), "keep_row": pa.array([b[1] for b in best], pa.int64()), "group_size": pa.array([b[3] for b in best], pa.int64())})

    return index.groupBy("shard").cogroup(records.groupBy("shard")).applyInArrow(run, _BEST)


def deduplicate(documents: DataFrame, seen: Column, shard_size: int = 4096) -> DataFrame:
    """Find the row that stays of each group of equal texts.

    ``seen`` is a condition on ``documents`` that is true for the history.
    Returns a row per document: doc_id, keep_id, group_size, kept, digest
    (SHA-256 of the text without white space). Of equal texts the longest in
    code points stays, then the one with the smallest doc_id; of rows that are
    the same in both, one stays. A null text is an empty one. ``shard_size`` is
    the mean number of digests in a shard of the index.

    Digests are written once to shared storage. The last join gives every row
    its group's record; adaptive execution splits the partition of a very
    large group.
    """
    spark = documents.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    folder = new_output_folder(spark, "digests")
    documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(F.regexp_replace(text, SPACE, ""), 256)).alias("digest"),
        F.char_length(text).cast("bigint").alias("length"),
        F.coalesce(seen, F.lit(False)).alias("seen"),
    ).write.parquet(folder)
    rows = spark.read.parquet(folder)
    shards = rows.count() // shard_size + 1
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))
    index = build_index(_records(rows.where("seen")))
    best = look_up(index, _records(rows.where("not seen")))
    return rows.join(best, "digest").select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
