"""Tables of distinct words and their token ids, one per Python worker.

Byte-pair encoding never merges across the white space that separates words,
so a text's ids are the ids of its words in order. A table encodes each
distinct word once, with the ``tokenizers`` library, and keeps the ids as
packed unsigned 32-bit little-endian integers; a text is then a join of its
words with the table, by position. Tables live as long as their worker, and
start afresh when they reach ``MOST_WORDS`` so their memory is bounded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

MOST_WORDS = 1_000_000

# Separators that Python counts as white space and tokenizers do not.
_CONTROL_SPACE = re.compile("[\x1c-\x1f]")
_WITH_SPACE = re.compile(r"\s*\S+|\s+")

# Words of printable ASCII and Latin-1 letters, whose lower case and Unicode
# form are the same in every library, and the pieces they are split into.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^a-zà-öø-ÿß0-9]+")


class WordTable:
    """Ids of texts under one tokenizer.

    ``keeps_space`` says whether white space is part of the ids (byte-level
    vocabularies) or is dropped (vocabularies of lower-case words)."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keeps_space = self.tokenizer.encode(" ", add_special_tokens=False).ids != []
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> Iterable[bytes]:
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(encoding.ids, dtype="<u4").tobytes()

    def _add(self, words: set[str]) -> None:
        whole, split = list(words), {}
        if not self.keeps_space:
            split = {w: _PIECES.findall(w.lower()) for w in words if _PLAIN.fullmatch(w) and "<|" not in w}
            whole = [w for w in words if w not in split]
            new = {p for pieces in split.values() for p in pieces}.difference(self.pieces)
            merge = self.tokenizer.model.tokenize
            for piece in filter(str.isascii, new):  # printable ASCII stands for itself in byte-level vocabularies
                self.pieces[piece] = np.array([t.id for t in merge(piece)], dtype="<u4").tobytes()
            new = [p for p in new if not p.isascii()]
            self.pieces.update(zip(new, self._encoded(new), strict=True))
        self.words.update(zip(whole, self._encoded(whole), strict=True))
        for word, pieces in split.items():
            self.words[word] = b"".join([self.pieces[p] for p in pieces])

    def encode(self, texts: Iterable[str | None]) -> Iterable[bytes]:
        """Packed ids of every text; a null text is an empty one."""
        for text in texts:
            if not text:
                yield b""
            elif _CONTROL_SPACE.search(text):
                yield from self._encoded([text])
            else:
                words = _WITH_SPACE.findall(text) if self.keeps_space else text.split()
                missing = set(words).difference(self.words)
                if len(self.words) + len(missing) > MOST_WORDS:
                    self.words, self.pieces, missing = {}, {}, set(words)
                if missing:
                    self._add(missing)
                yield b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def word_table(definition: str) -> WordTable:
    """The worker's table for a tokenizer, given the text of its JSON file."""
    return WordTable(definition)
