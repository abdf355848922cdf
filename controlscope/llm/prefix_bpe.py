"""Byte-level byte-pair encoding by dynamic programming over byte prefixes.

The encoding of a byte string has one last token, and what precedes that token
is encoded as if it stood alone. So it is enough to store the last token of every
prefix: the one token that ends there and stays apart from the last token before
it. A whole encoding is read off backwards. An appended or edited text keeps
the stored tokens of all prefixes that did not change.

Texts are cut into pieces as the vocabulary's split pattern does. Every distinct
piece of a block of texts is encoded once, all of them together in numpy.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from controlscope.llm.shipping import ship_package
from controlscope.llm.textgrams import Block, blocks

SPACE, LETTER, NUMBER, OTHER = range(4)
_NEVER = np.int64(1) << 40  # later than any merge
_LONG = 256  # bytes of a piece that is no longer encoded side by side with others
_BLOCK = 4 << 20  # bytes of texts that share their distinct pieces
_STEP = 1 << 18  # bytes of distinct pieces that are encoded side by side
_TOKENS = 1 << 18  # ids that are joined with their bytes in one step


def read_ranks(lines: str) -> dict[bytes, int]:
    """Ranks by token bytes, from the text of a file with a base64 token and its
    rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines.splitlines()))}


def _halves(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int] | None:
    """The two tokens that are merged last into ``token``; None if merging its
    bytes in order of rank does not lead to it."""
    parts, own = [token[i : i + 1] for i in range(len(token))], ranks[token]
    while len(parts) > 2:
        merged = [ranks.get(a + b, own) for a, b in zip(parts, parts[1:])]
        at = merged.index(min(merged))
        if merged[at] >= own:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _character_classes() -> np.ndarray:
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):  # all but surrogates
        characters = "".join(map(chr, range(first, last)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for found in regex.finditer(pattern, characters):
                classes[first + found.start() : first + found.end()] = kind
    return classes


class _Lookup:
    """Values by non-negative 64-bit keys, for whole arrays of keys at once: each
    key lies in the first free slot after the one that it is hashed to."""

    def __init__(self, entries: Mapping[int, int]) -> None:
        bits = max(len(entries), 1).bit_length() + 2
        self.shift = np.uint64(64 - bits)
        self.keys = np.full((1 << bits) + len(entries) + 1, -1, dtype=np.int64)
        self.values = np.full(len(self.keys), -1, dtype=np.int64)
        keys = np.fromiter(entries, dtype=np.int64, count=len(entries))
        for slot, (key, value) in zip(self._slots(keys).tolist(), entries.items(), strict=True):
            while self.keys[slot] >= 0:
                slot += 1
            self.keys[slot], self.values[slot] = key, value

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where it has none."""
        slots = self._slots(keys)
        held = self.keys[slots]
        out = np.where(held == keys, self.values[slots], -1)
        left = np.flatnonzero((held != keys) & (held >= 0))
        while len(left):
            slots[left] += 1
            held = self.keys[slots[left]]
            found = held == keys[left]
            out[left[found]] = self.values[slots[left[found]]]
            left = left[~found & (held >= 0)]
        return out


@dataclass(frozen=True)
class Vocabulary:
    """Tables of a byte-level vocabulary: the bytes of each id, when and from
    which two tokens it is merged, and a tree of all token prefixes."""

    tokens: pa.Array
    lengths: np.ndarray
    merged_at: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: _Lookup
    edges: _Lookup
    node_tokens: np.ndarray
    classes: np.ndarray

    @staticmethod
    def of(ranks: Mapping[bytes, int]) -> Vocabulary:
        """Raises if one of the 256 bytes has no rank: not every text could be
        encoded."""
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} of the 256 single bytes")
        size = max(ranks.values()) + 1
        names: list[bytes] = [b""] * size
        merged_at = np.full(size, -1, dtype=np.int64)
        left = np.arange(size)
        right = np.arange(size)
        pairs: dict[int, int] = {}
        nodes, edges, node_tokens = {b"": 0}, {}, [-1]
        for token, rank in ranks.items():
            names[rank] = token
            if len(token) > 1:
                halves = _halves(token, ranks)
                if halves is None:
                    continue  # only a piece that is this token as a whole gets it
                left[rank], right[rank] = halves
                merged_at[rank] = rank
                pairs[halves[0] << 32 | halves[1]] = rank
            node = 0
            for end in range(1, len(token) + 1):
                child = nodes.setdefault(token[:end], len(nodes))
                if child == len(node_tokens):
                    node_tokens.append(-1)
                    edges[node << 8 | token[end - 1]] = child
                node = child
            node_tokens[node] = rank
        return Vocabulary(
            pa.array(names, pa.binary()), np.array([len(name) for name in names]), merged_at, left, right,
            _Lookup(pairs), _Lookup(edges), np.array(node_tokens), _character_classes(),
        )

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` next to each other are what their
        joint bytes are encoded to.

        The merges that led to both are undone, latest first. If the two
        tokens at the border could have been merged before one of them was
        merged further, the pair would never have come about."""
        apart, at, before = np.ones(len(a), dtype=bool), np.arange(len(a)), np.full(len(a), _NEVER)
        while len(at):
            merged = self.pairs.find(a << 32 | b)
            joined = (merged >= 0) & (merged < before)
            apart[at[joined]] = False
            when_a, when_b = self.merged_at[a], self.merged_at[b]
            left = ~joined & (np.maximum(when_a, when_b) >= 0)
            at, a, b, when_a, when_b = at[left], a[left], b[left], when_a[left], when_b[left]
            undo_a = when_a > when_b
            before = np.where(undo_a, when_a, when_b + 1)  # of equal merges the left one comes first
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart

    def _ending(self, data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens that end at each wanted byte and lie inside its piece, longest
        first, and the index of each byte's first one."""
        stops = np.repeat(offsets[1:], np.diff(offsets))
        at, node, length = np.arange(len(data)), np.zeros(len(data), dtype=np.int64), 0
        ends, tokens = [], []
        while len(at):
            node = self.edges.find(node << 8 | data[at + length])
            at, node = at[node >= 0], node[node >= 0]
            token = self.node_tokens[node]
            hit = (token >= 0) & wanted[at + length]
            ends.append(at[hit] + length)
            tokens.append(token[hit])
            length += 1
            inside = at + length < stops[at]
            at, node = at[inside], node[inside]
        ends, tokens = np.concatenate([*ends[::-1], []]).astype(np.int64), np.concatenate([*tokens[::-1], []]).astype(np.int64)
        order = np.argsort(ends, kind="stable")
        counts = np.bincount(ends, minlength=len(data))
        return tokens[order], np.cumsum(counts) - counts

    def last_tokens(self, data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
        """The last token of every prefix of every piece, one for each byte.
        ``known`` holds tokens stored earlier and -1 where there is none."""
        last = np.full(len(data), -1, dtype=np.int64) if known is None else known.astype(np.int64)
        tokens, first = self._ending(data, offsets, last < 0)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = offsets[:-1][order], sizes[order]
        for place in range(min(int(sizes.max(initial=0)), _LONG)):
            ends = starts[: np.searchsorted(-sizes, -place)] + place
            ends = ends[last[ends] < 0]
            at = first[ends]
            while len(ends):
                token = tokens[at]
                length = self.lengths[token]
                fits = length == place + 1
                inner = np.flatnonzero(~fits)
                fits[inner] = self.stay_apart(last[ends[inner] - length[inner]], token[inner])
                last[ends[fits]] = token[fits]
                ends, at = ends[~fits], at[~fits] + 1
        for start, size in zip(starts[sizes > _LONG].tolist(), sizes[sizes > _LONG].tolist()):
            self._continue(last, tokens, first, start, size)
        return last

    def _continue(self, last: np.ndarray, tokens: np.ndarray, first: np.ndarray, start: int, size: int) -> None:
        """Last tokens of one long piece beyond its first ``_LONG`` bytes."""
        apart: dict[tuple[int, int], bool] = {}
        for end in range(start + _LONG, start + size):
            at = int(first[end])
            while last[end] < 0:
                token = int(tokens[at])
                before = end - int(self.lengths[token])
                pair = (int(last[before]), token) if before >= start else None
                if pair is not None and pair not in apart:
                    apart[pair] = bool(self.stay_apart(np.array([pair[0]]), np.array([token]))[0])
                if pair is None or apart[pair]:
                    last[end] = token
                at += 1

    def read_back(self, last: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and the number of ids of each, from the last token
        of every prefix."""
        at, piece, step = offsets[1:] - 1, np.arange(len(offsets) - 1), 0
        at, piece = at[np.diff(offsets) > 0], piece[np.diff(offsets) > 0]
        pieces, steps, ids = [], [], []
        while len(at):
            token = last[at]
            pieces.append(piece)
            steps.append(np.full(len(at), step))
            ids.append(token)
            at, step = at - self.lengths[token], step + 1
            more = at >= offsets[piece]
            at, piece = at[more], piece[more]
        if not ids:
            return np.empty(0, dtype=np.int64), np.zeros(len(offsets) - 1, dtype=np.int64)
        pieces, steps, ids = np.concatenate(pieces), np.concatenate(steps), np.concatenate(ids)
        counts = np.bincount(pieces, minlength=len(offsets) - 1)
        out = np.empty(len(ids), dtype=np.int64)
        out[np.cumsum(counts)[pieces] - 1 - steps] = ids
        return out, counts

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and the number of ids of each, computed for some
        ``_STEP`` bytes of pieces at a time."""
        found, at = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))], 0
        while at < len(offsets) - 1:
            to = max(int(np.searchsorted(offsets, offsets[at] + _STEP, side="right")) - 1, at + 1)
            own = offsets[at : to + 1] - offsets[at]
            found.append(self.read_back(self.last_tokens(data[offsets[at] : offsets[to]], own), own))
            at = to
        return np.concatenate([ids for ids, _ in found]), np.concatenate([counts for _, counts in found])

    def split(self, block: Block) -> np.ndarray:
        """First bytes of the pieces of all texts, and the end of the block.

        Pieces are runs of letters, of numbers or of other characters, each
        with one space before it, the endings 's 't 're 've 'm 'll 'd, and runs
        of white space, which leave their last character to what follows."""
        data, size = block.data, len(block.data)
        kind = np.append(self.classes[:256][data], np.uint8(255))
        lead = np.flatnonzero(data >= 0xC0)
        if len(lead):
            extra = 1 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
            point = data[lead].astype(np.int64) & (0x3F >> extra)
            for k in range(1, 4):
                more = extra >= k
                point[more] = point[more] << 6 | (data[np.minimum(lead[more] + k, size - 1)] & 0x3F)
            own = self.classes[np.minimum(point, 0x10FFFF)]
            for k in range(4):
                more = extra >= k
                kind[np.minimum(lead[more] + k, size - 1)] = own[more]
        begins = np.zeros(size + 1, dtype=bool)
        begins[block.offsets] = True
        cut = begins.copy()
        cut[1:size] |= kind[1:size] != kind[: size - 1]
        runs = np.flatnonzero(cut[:size] & (kind[:size] != SPACE) & ~begins[:size])
        runs = runs[kind[runs - 1] == SPACE]  # these follow white space
        cut[runs[data[runs - 1] == 0x20]] = False
        final = runs - 1
        for _ in range(3):
            final = final - ((data[final] & 0xC0) == 0x80)
        cut[final] = True
        quotes = np.flatnonzero((data == 0x27) & cut[:size])
        padded = np.append(data, np.zeros(3, dtype=np.uint8))
        own_text = np.append(~begins, [False, False])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, np.frombuffer(b"stmd", dtype=np.uint8)) & own_text[quotes + 1]
        long = (((one == 0x72) | (one == 0x76)) & (two == 0x65) | (one == 0x6C) & (two == 0x6C)) & own_text[quotes + 1] & own_text[quotes + 2]
        cut[quotes[short | long] + 1] = False
        cut[quotes[short] + 2] = True
        cut[quotes[long] + 3] = True
        return np.flatnonzero(cut)

    def encode(self, block: Block, known: np.ndarray | None = None, keep: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Ids of all texts of a block, the index of each text's first id, and
        the last token of every prefix if ``keep`` says so."""
        cuts = self.split(block)
        if len(cuts) < 2:
            return np.empty(0, dtype=np.int64), np.zeros(len(block.offsets), dtype=np.int64), np.empty(0, dtype=np.int64)
        pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(block.data))])
        last = None
        if keep:
            last = self.last_tokens(block.data, cuts, known)
            place, distinct = np.arange(len(pieces)), pieces
        else:
            coded = pieces.dictionary_encode()
            place, distinct = coded.indices.to_numpy(), coded.dictionary
        whole = pc.index_in(distinct, self.tokens).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        rest = np.flatnonzero(whole < 0)
        other = distinct.take(pa.array(rest))
        data, offsets = _buffers(other)
        if last is None:
            ids, counts = self._encode_pieces(data, offsets)
        else:
            inside = np.repeat(whole < 0, np.diff(cuts))
            ids, counts = self.read_back(last[inside], offsets)
        sizes = np.ones(len(distinct), dtype=np.int64)
        sizes[rest] = counts
        first = np.cumsum(sizes) - sizes
        flat = np.empty(int(sizes.sum()), dtype=np.int32)
        flat[first[whole >= 0]] = whole[whole >= 0]
        flat[_ranges(first[rest], counts)] = ids
        lengths = sizes[place]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return flat[_ranges(first[place], lengths)], starts[np.searchsorted(cuts, block.offsets)], last


def _buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary array that starts at its buffers' start."""
    offsets = np.frombuffer(array.buffers()[1] or b"\0\0\0\0", dtype=np.int32)[: len(array) + 1].astype(np.int64)
    return np.frombuffer(array.buffers()[2] or b"", dtype=np.uint8)[: offsets[-1]], offsets


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int32()))


def encode(documents: DataFrame, ranks: Mapping[bytes, int], prefixes: str | None = None) -> DataFrame:
    """Add ``ids`` (array of int): the encoding of the whole ``text`` without
    special tokens, an empty array for a null or empty text.

    ``prefixes`` names a further column that keeps the last token of every byte
    prefix, four bytes each, for ``encode_edited``. Columns that had these names
    are replaced; all others pass through, null or not."""
    kept = documents.drop("ids", *([prefixes] if prefixes else []))
    ship_package(documents.sparkSession)
    vocabulary = documents.sparkSession.sparkContext.broadcast(Vocabulary.of(ranks))
    fields = [StructField("ids", ArrayType(IntegerType())), *([StructField(prefixes, BinaryType())] if prefixes else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], _BLOCK >> 2 if prefixes else _BLOCK):
                ids, first, last = vocabulary.value.encode(block, keep=prefixes is not None)
                columns = [*batch.slice(block.first, len(block)).columns, _lists(ids, first)]
                if prefixes:
                    columns.append(_stored(last, block))
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *[field.name for field in fields]])

    return kept.mapInArrow(run, StructType([*kept.schema, *fields]))


def _stored(last: np.ndarray, block: Block) -> pa.Array:
    packed = last.astype("<i4").tobytes()
    return pa.array([packed[4 * a : 4 * b] for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True)], pa.binary())


def _unchanged(vocabulary: Vocabulary, old: Block, new: Block, stored: list[bytes | None]) -> np.ndarray:
    """Stored last tokens for the prefixes in ``new`` that ``old`` has too: in
    pieces that begin at the same place before or after the edit."""
    known = np.full(len(new.data), -1, dtype=np.int64)
    old_cuts, new_cuts = vocabulary.split(old), vocabulary.split(new)
    for row, packed in enumerate(stored):
        a, b = old.data[old.offsets[row] : old.offsets[row + 1]], new.data[new.offsets[row] : new.offsets[row + 1]]
        if not packed or len(packed) != 4 * len(a) or not len(b):
            continue
        tokens, size = np.frombuffer(packed, dtype="<i4"), min(len(a), len(b))
        same = a[:size] == b[:size]
        head = size if same.all() else int(np.argmin(same))
        same = a[len(a) - size :][::-1] == b[len(b) - size :][::-1]
        tail = min(size if same.all() else int(np.argmin(same)), size - head)
        own = known[new.offsets[row] : new.offsets[row + 1]]
        starts = [cuts[np.searchsorted(cuts, offsets[row]) : np.searchsorted(cuts, offsets[row + 1])] - offsets[row] for cuts, offsets in ((old_cuts, old.offsets), (new_cuts, new.offsets))]
        shared = np.intersect1d(*starts)
        for begin, end in zip(starts[1].tolist(), [*starts[1][1:].tolist(), len(b)], strict=True):
            if begin < head and begin in shared:
                own[begin : min(end, head)] = tokens[begin : min(end, head)]
        moved = np.isin(starts[1] - len(b), starts[0] - len(a)) & (starts[1] >= len(b) - tail)
        if moved.any():
            begin = int(starts[1][np.argmax(moved)])  # from here on both texts are cut alike
            own[begin:] = tokens[len(a) - len(b) + begin :]
    return known


def encode_edited(encoded: DataFrame, ranks: Mapping[bytes, int], prefixes: str, edited: str) -> DataFrame:
    """Encode the texts in column ``edited``, each a changed or extended
    ``text``, from what ``encode`` stored in ``prefixes``. Only prefixes near
    the edits are computed. Returns the same columns with ``text``, ``ids`` and
    ``prefixes`` brought up to date; rows without stored prefixes are encoded
    anew."""
    ship_package(encoded.sparkSession)
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary.of(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for new in blocks(batch[edited], _BLOCK >> 2):
                own = batch.slice(new.first, len(new))
                old = next(iter(blocks(own["text"], 1 << 40)))
                known = _unchanged(vocabulary.value, old, new, own[prefixes].to_pylist())
                ids, first, last = vocabulary.value.encode(new, known, keep=True)
                now = {"text": own[edited], "ids": _lists(ids, first), prefixes: _stored(last, new)}
                yield pa.RecordBatch.from_arrays([now.get(name, own[name]) for name in own.schema.names], names=own.schema.names)

    return encoded.mapInArrow(run, encoded.schema)


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``ids`` stand for; empty for a
    null array."""
    kept = encoded.drop("decoded")
    names = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        names[rank] = token
    ship_package(encoded.sparkSession)
    table = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(names), dtype=np.uint8), np.cumsum([0, *map(len, names)])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, offsets = table.value
        lengths = np.diff(offsets)
        for batch in batches:
            counts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy())])
            ids, at = batch["ids"].flatten().to_numpy(), 0
            while at < batch.num_rows:
                to = max(int(np.searchsorted(counts, counts[at] + _TOKENS, side="right")) - 1, at + 1)
                own = ids[counts[at] : counts[to]]
                ends = np.concatenate([[0], np.cumsum(lengths[own])])[counts[at : to + 1] - counts[at]]
                text = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[_ranges(offsets[own], lengths[own])])])
                yield pa.RecordBatch.from_arrays([*batch.slice(at, to - at).columns, text], names=[*batch.schema.names, "decoded"])
                at = to

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("decoded", BinaryType())]))
