"""A forest of prefix trees over MinHash signatures.

Each tree orders the texts by its own run of hashes, so texts that agree on a
prefix stand side by side. Every text starts with the longest prefix. It is
shortened for those that have not found enough partners to reach the target
recall, down to the length at which a single partner at the threshold is found
with that recall. Crowded places thus keep long prefixes and small groups, and
lonely texts search wider.

Two texts are candidates if, in some tree, they share a prefix as long as the
shorter of their two lengths. The first such tree alone reports the pair, which
its signatures tell without a look at the other trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa

from controlscope.llm.textgrams import mix

HASH_BYTES = 2


@dataclass(frozen=True)
class JoinConfig:
    """``trees`` trees of ``longest_prefix`` hashes each; ``recall`` is the least
    share of links expected among the candidates. ``chunk_rows`` and
    ``chunk_bytes`` bound what is compared in one step. Signatures whose
    agreement is more than ``slack`` below the threshold (some four standard
    deviations) are no candidates."""

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 16
    longest_prefix: int = 6
    recall: float = 0.999
    slack: float = 0.2
    chunk_rows: int = 512
    chunk_bytes: int = 8 << 20

    def chance(self, length: int) -> float:
        """Chance that two texts at the threshold share a prefix in some tree."""
        return 1 - (1 - self.threshold**length) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        return next((n for n in range(self.longest_prefix, 1, -1) if self.chance(n) >= self.recall), 1)

    def enough(self, length: int) -> int:
        """Partners a text must have found at this length to keep it: with
        them, one more partner at the threshold may be missed by ``chance``
        and the expected share of links found is still ``recall``."""
        return max(ceil((self.recall - self.chance(length)) / (1 - self.recall)), 1)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``task``, in tables that never cut the rows of a task."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tasks = batch["task"].to_numpy()
        cut = int(np.argmax(tasks == tasks[-1]))
        if not cut and (not held or held[-1]["task"][-1].as_py() == tasks[0]):
            held.append(batch)
        else:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index linked with each of ``size`` items."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


class Prefixes:
    """The signatures of a table's rows and a code for every prefix of theirs."""

    def __init__(self, table: pa.Table, config: JoinConfig) -> None:
        self.hashes = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint16).reshape(table.num_rows, config.trees * config.longest_prefix)
        self.tree = table["tree"].to_numpy()
        self.shortest = config.shortest_prefix
        by_tree = self.hashes.reshape(-1, config.trees, config.longest_prefix).astype(np.uint64)
        codes, code = [], np.zeros(by_tree.shape[:2], dtype=np.uint64)
        for k in range(config.longest_prefix):
            code = mix((code << np.uint64(1)) + by_tree[:, :, k] + np.uint64(1))
            codes.append(code)
        self.codes = np.stack(codes[self.shortest - 1 :], axis=2)

    def agree(self, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
        return (self.hashes[a] == self.hashes[b]).mean(axis=1) >= least

    def reported(self, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which of the pairs (a, b) of one tree are candidates that no earlier
        tree reports."""
        level = np.minimum(lengths[a], lengths[b]) - self.shortest
        tree = self.tree[a]
        left = np.flatnonzero(self.codes[a, tree, level] == self.codes[b, tree, level])
        for earlier in range(self.codes.shape[1]):
            later = tree[left] > earlier
            if not later.any():
                break
            x, y, z = a[left], b[left], level[left]
            left = left[~(later & (self.codes[x, earlier, z] == self.codes[y, earlier, z]))]
        return left


def kept_lengths(config: JoinConfig) -> Callable:
    """Texts that may keep a prefix longer than the shortest, and its length:
    (node, length). The rows of a task are sorted by their tree's hashes, so a
    text's next neighbours are those with the longest common prefixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longer = range(config.shortest_prefix + 1, config.longest_prefix + 1)
        for table in runs(batches):
            rows, tasks, node = table.num_rows, table["task"].to_numpy(), table["node"].to_numpy()
            prefixes = Prefixes(table, config)
            own = prefixes.codes[np.arange(rows), prefixes.tree]
            found = np.zeros((rows, len(longer) + 1), dtype=np.int64)
            for apart in range(1, max(map(config.enough, longer), default=0) + 1):
                at = np.flatnonzero(tasks[:-apart] == tasks[apart:])
                at = at[prefixes.agree(at, at + apart, config.threshold)]
                same = own[at] == own[at + apart]
                found[at] += same
                found[at + apart] += same
            length = np.full(rows, config.shortest_prefix)
            for level, n in enumerate(longer, 1):
                length[found[:, level] >= config.enough(n)] = n
            kept = length > config.shortest_prefix
            yield pa.RecordBatch.from_arrays([pa.array(node[kept]), pa.array(length[kept].astype(np.int32))], names=["node", "length"])

    return run


def candidate_cells(config: JoinConfig) -> Callable:
    """The rows of each task that have candidates there, with a ``cell`` that
    all texts connected by candidate pairs within the task share. Rows are
    compared whose ``side`` is 0 or differs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches):
            rows, tasks = table.num_rows, table["task"].to_numpy()
            side, length = table["side"].to_numpy(), table["length"].to_numpy()
            prefixes = Prefixes(table, config)
            last = np.flatnonzero(np.append(tasks[1:] != tasks[:-1], True))
            ends = last[np.searchsorted(last, np.arange(rows))] + 1
            left, right, at, apart = [], [], np.arange(rows), 0
            while len(at):
                apart += 1
                at = at[at + apart < ends[at]]
                near = at[(side[at] == 0) | (side[at] != side[at + apart])]
                near = near[prefixes.reported(near, near + apart, length)]
                near = near[prefixes.agree(near, near + apart, config.threshold - config.slack)]
                left.append(near)
                right.append(near + apart)
            a, b = np.concatenate(left), np.concatenate(right)
            chosen = np.unique(np.concatenate([a, b]))
            cell = table["node"].to_numpy()[roots(rows, a, b)[chosen]]
            yield from table.take(pa.array(chosen)).append_column("cell", pa.array(cell)).select(["task", "cell", "side", "node", "tree", "length", "signature"]).to_batches()

    return run
